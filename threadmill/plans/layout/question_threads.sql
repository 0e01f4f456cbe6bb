with remarks as (
    select post_id, list(struct_pack(id, user_id, text) order by id) as found
    from (select distinct * from site_comments) group by all),
posts as (select *, coalesce(found, []) as comments from site_posts left join remarks on post_id = id),
replies as (
    select parent_id, list(struct_pack(id, owner_user_id, score, body, comments) order by id) as answers
    from posts where post_type_id <> 1 group by all)
select id as question_id, title, body, comments, coalesce(answers, []) as answers
from posts left join replies on replies.parent_id = id
where post_type_id = 1
