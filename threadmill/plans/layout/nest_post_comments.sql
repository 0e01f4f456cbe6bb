with lists as (
    select post_id, list(struct_pack(id, score, text, creation_date, user_id) order by line_no) as comments
    from {{comment_records: comment_dump}} group by all)
select id as post_id, post_type_id, parent_id, title, body, coalesce(comments, []) as comments
from {{post_records}} left join lists on lists.post_id = id
where id is not null
qualify row_number() over (partition by id order by line_no desc) = 1
