with posts as {{nested_records}},
lists as (
    select parent_id, list(struct_pack(id, post_type_id, score, owner_user_id, body) order by line_no) as answers
    from posts where post_type_id <> 1 group by all)
select id as question_id, title, body, score, owner_user_id, coalesce(answers, []) as answers
from posts left join lists on lists.parent_id = id
where post_type_id = 1 and id is not null
qualify row_number() over (partition by id order by line_no desc) = 1
