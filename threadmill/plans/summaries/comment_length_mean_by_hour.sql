select hour_of_day, count(*) as comment_count, avg(text_length) as mean_length
from {{dump_comment_lengths}} group by all
