with post_rows as {{post_records}}, latest as {{last_records: post_rows}}, posts as {{thread_posts: latest}},
records as (
    select question_id, id as post_id, 0::bigint as comment_no, role as kind, id, score, creation_date,
        owner_user_id as user_id, title, body as text
    from posts
    union all
    select question_id, post_id, row_number() over (partition by post_id order by said.line_no), 'comment',
        said.id, said.score, said.creation_date, user_id, null, text
    from {{comment_records: comment_dump}} said join posts on posts.id = post_id)
select *, (row_number() over (thread order by post_id <> question_id, post_id, comment_no) + 9) // 10 as part_no,
    (count(*) over thread + 9) // 10 as part_count
from records window thread as (partition by question_id)
