select distinct user_id from {{comment_records: comment_dump}} where user_id is not null
