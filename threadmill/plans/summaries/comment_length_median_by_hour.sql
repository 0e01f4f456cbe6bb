select hour_of_day, median(text_length) as median_length, stddev_samp(text_length) as stddev_length
from {{dump_comment_lengths}} group by all
