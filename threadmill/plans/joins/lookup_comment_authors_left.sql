select comment_line_no, comment_line, user_id, user_line_no, user_line
from {{comment_lines}}
left join (from {{user_lines}} qualify user_line_no = max(user_line_no) over (partition by user_id)) using (user_id)
