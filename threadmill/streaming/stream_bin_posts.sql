select unnest({{post_bins}}) as bin, id as post_id, title, tags from site_posts
