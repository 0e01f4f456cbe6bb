with uses as (
    select id, date_trunc('month', creation_date)::date as month_start, unnest(words) as word from {{post_words}}),
postings as (
    select word, month_start, id, count(*) as uses,
        (row_number() over (partition by word, month_start order by id) - 1) // 20 + 1 as part_no
    from uses group by word, month_start, id)
select word, month_start, part_no, count(*) over (partition by word, month_start) as part_count,
    list(id order by id) as post_ids, sum(uses)::bigint as occurrences
from postings group by word, month_start, part_no
