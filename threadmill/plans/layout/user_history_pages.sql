with written as (
    select owner_user_id as user_id, 'post' as kind, id, id as post_id, creation_date, score, body as text from site_posts
    union
    select user_id, 'comment', id, post_id, creation_date, score, text from site_comments),
numbered as (
    select *, row_number() over (partition by user_id order by creation_date nulls last, kind desc, id) - 1 as place
    from written where user_id is not null)
select user_id, place // 100 + 1 as part_no, count(*) over (partition by user_id) as part_count,
    list(struct_pack(kind, id, post_id, creation_date, score, text) order by place) as entries
from numbered group by user_id, part_no
