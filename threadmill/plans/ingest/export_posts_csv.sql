select * from site_posts
