select user_id, min(creation_date) as first_time, max(creation_date) as last_time, count(*) as comment_count
from {{comment_records: comment_dump}} where user_id is not null and creation_date is not null
group by all
