select distinct id, post_id, score, text, creation_date, user_display_name, user_id
from {{comment_records: comment_dump}}
