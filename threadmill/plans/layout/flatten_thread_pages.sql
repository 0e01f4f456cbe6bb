with posts as {{thread_posts: site_posts}}
select role as kind, id, if(role = 'answer', question_id, null) as parent_id, owner_user_id as user_id, score,
    if(role = 'question', title, null) as title, body as text
from posts
union
select 'comment', id, post_id, user_id, score, null, text from site_comments where post_id in (select id from posts)
