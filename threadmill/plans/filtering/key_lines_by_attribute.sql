select line_no, attributes['UserId'] as key_text, line
from {{classified_lines: comment_dump}} where key_text <> ''
