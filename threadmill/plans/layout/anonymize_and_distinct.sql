with comments as {{comment_records: comment_dump}}
select 'anonymize' as branch, null::bigint as user_id, post_id, score, text, user_display_name,
    creation_date::date as creation_day
from comments
union all by name
select distinct 'distinct' as branch, user_id from comments where user_id is not null
