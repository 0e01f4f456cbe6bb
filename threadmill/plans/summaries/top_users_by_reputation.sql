select (row_number() over (order by reputation desc, id))::integer as place, id as user_id, reputation, line
from (
    select * from {{user_records}} where id is not null and reputation >= 0
    qualify row_number() over (partition by id order by line_no desc) = 1)
qualify place <= 10
