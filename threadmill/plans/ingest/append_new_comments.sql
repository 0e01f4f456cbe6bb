select distinct *, null::varchar as source_file from site_comments
union all
select id, post_id, score, text, creation_date, user_display_name, user_id, file_name
from {{comment_records: comment_dump}}
where id is not null and id not in (select id from site_comments)
qualify row_number() over (partition by id order by line_no) = 1
