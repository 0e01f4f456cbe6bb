select user_id, user_line_no, comment_line_no, user_line, comment_line
from {{user_lines}} full join (from {{comment_lines}} where user_id is not null) using (user_id)
