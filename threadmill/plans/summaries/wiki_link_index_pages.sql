with citations as (
    select url, unnest(post_ids) as id, (generate_subscripts(post_ids, 1) - 1) // 20 + 1 as part_no
    from ({{wiki_link_index}}))
select url, part_no, count(*) over (partition by url) as part_count, list(id order by id) as post_ids
from citations group by url, part_no
