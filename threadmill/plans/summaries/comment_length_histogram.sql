select hour(creation_date)::integer as hour_of_day, length(text) as text_length, count(*) as comment_count
from site_comments where text is not null and creation_date is not null
group by all
