with user_rows as {{user_records}}, post_rows as {{post_records}}, comment_rows as {{comment_records: comment_dump}},
posts as {{last_records: post_rows}},
homes as (
    select post.id as post_id, post.post_type_id, question.id as question_id, question.title, question.tags
    from posts post left join (from posts where post_type_id = 1) question
        on question.id = case post.post_type_id when 1 then post.id when 2 then post.parent_id end
    where post.post_type_id is distinct from 2 or question.id is not null)
select said.id as comment_id, post_id, score, text, said.creation_date, author.id as user_id, display_name, reputation,
    post_type_id, question_id, title, tags
from {{last_records: comment_rows}} said join homes using (post_id)
left join {{last_records: user_rows}} author on author.id = said.user_id
