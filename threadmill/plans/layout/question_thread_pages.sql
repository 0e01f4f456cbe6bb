with posts as {{thread_posts: site_posts}},
entries as (
    select question_id, role as kind, id, id as post_id, owner_user_id as user_id, score, body as text from posts
    union
    select question_id, 'comment', said.id, post_id, user_id, said.score, text
    from site_comments said join posts on posts.id = post_id),
numbered as (
    select *,
        row_number() over (partition by question_id order by post_id <> question_id, post_id, kind = 'comment', id) as n
    from entries),
pages as (
    select question_id, (n - 1) // 100 + 1 as part_no,
        list(struct_pack(kind, id, post_id, user_id, score, text) order by n) as entries
    from numbered group by all)
select question_id, part_no, count(*) over (partition by question_id) as part_count, title, entries
from pages join site_posts on id = question_id
