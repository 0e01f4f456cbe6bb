select user_id, min(creation_date) as first_time, max(creation_date) as last_time, count(distinct id) as comment_count
from site_comments where user_id is not null and creation_date is not null
group by all
