with latest as (
    select id, score, owner_user_id from {{post_records}}
    qualify row_number() over (partition by id order by line_no desc) = 1),
posts as (select * from ({{nest_post_comments}}) join latest on id = post_id),
replies as (
    select parent_id, list(struct_pack(id, post_type_id, score, owner_user_id, body, comments) order by id) as answers
    from posts where post_type_id <> 1 group by all)
select id as question_id, title, body, score, owner_user_id, comments, coalesce(answers, []) as answers
from posts left join replies on replies.parent_id = id
where post_type_id = 1
