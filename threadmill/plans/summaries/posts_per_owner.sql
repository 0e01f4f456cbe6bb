select owner_user_id, count(*) as post_count, avg(count(*)) over () as mean_posts
from site_posts where owner_user_id is not null
group by owner_user_id
