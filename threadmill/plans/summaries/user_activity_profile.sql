select users.id as user_id, reputation,
    (select count(*) from site_posts where owner_user_id = users.id and post_type_id = 1) as question_count,
    (select count(*) from site_posts where owner_user_id = users.id and post_type_id = 2) as answer_count,
    count(comments.id) as comment_count,
    min(comments.creation_date) as first_comment, max(comments.creation_date) as last_comment,
    median(length(text)) as median_length
from site_users users left join (select distinct * from site_comments) comments on comments.user_id = users.id
group by users.id, reputation
