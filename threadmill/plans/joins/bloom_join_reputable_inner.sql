select user_id, user_line_no, comment_line_no, user_line, comment_line, reputation
from {{user_lines}} join {{comment_lines}} using (user_id)
where reputation > 1500
