select *, case when post_count < avg(post_count) over () then 'belowAverage' else 'aboveAverage' end as bin
from {{post_owners}}
