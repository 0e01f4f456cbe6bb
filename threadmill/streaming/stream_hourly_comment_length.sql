select date_trunc('hour', creation_date) as hour_start, count(*) as comment_count, avg(length(text)) as mean_length
from site_comments where text is not null and creation_date is not null
group by all
