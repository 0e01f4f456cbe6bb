select distinct comment.id as comment_id, post_id, owner_user_id, user_id,
    post.creation_date as post_time, comment.creation_date as comment_time
from site_comments comment join site_posts post on post.id = post_id
where comment.creation_date between post.creation_date and post.creation_date + interval 24 hour
