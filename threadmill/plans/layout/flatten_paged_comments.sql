select row_number() over (partition by post_id order by line_no) as child_no, post_id, id as comment_id,
    score, text, creation_date, user_id, user_display_name
from {{comment_records: comment_dump}} where post_id in (select id from {{post_records}})
