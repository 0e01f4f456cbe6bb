select id as user_id, reputation, last_access_date, line_no
from {{user_records}} where id is not null and reputation is not null
qualify line_no = max(line_no) over (partition by id)
