select word, date_trunc('month', creation_date)::date as month_start,
    count(distinct id) as comment_count, count(distinct user_id) as user_count
from (select *, unnest({{tokens: text}}) as word from site_comments where creation_date is not null)
where word in (select word from hot_words)
group by all
