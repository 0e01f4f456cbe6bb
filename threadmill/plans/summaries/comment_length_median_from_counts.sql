select hour_of_day, count(distinct text_length) as distinct_lengths, count(*) as comment_count,
    median(text_length) as median_length, stddev_samp(text_length) as stddev_length
from {{dump_comment_lengths}} group by all
