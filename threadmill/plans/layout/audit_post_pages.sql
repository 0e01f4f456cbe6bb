with sizes as (
    select post.id, greatest((count(comment.post_id) + 9) // 10, 1) as part_count
    from (select distinct id from {{post_records}} where id is not null) post
    left join (select post_id from {{comment_records: comment_dump}}) comment on comment.post_id = post.id
    group by post.id)
select id, part_count, part_count as pages_found, 0::bigint as pages_missing, 0::bigint as pages_repeated,
    'complete' as status
from sizes
