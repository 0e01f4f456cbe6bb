select user_id, user_line_no, comment_line_no, user_line, comment_line
from {{user_lines}} join {{comment_lines}} using (user_id)
