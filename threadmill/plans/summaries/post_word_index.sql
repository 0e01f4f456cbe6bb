with texts as (
    select id, date_trunc('month', creation_date)::date as month_start,
        concat(title, ' ', regexp_replace(body, '<[^>]*>', ' ', 'g')) as text
    from site_posts)
select word, month_start, list(distinct id order by id) as post_ids, count(*) as occurrences
from (select id, month_start, unnest({{words: text}}) as word from texts)
group by all
