with lines as (
    select 'user_dump' as dump_name, * from {{classified_lines: user_dump}}
    union all select 'post_dump', * from {{classified_lines: post_dump}}
    union all select 'comment_dump', * from {{classified_lines: comment_dump}}
    union all select 'flagged_dump', * from {{classified_lines: flagged_dump}})
select dump_name, file_name, count(*) as line_count,
    count(*) filter (kind = 'record') as record_count,
    count(*) filter (kind = 'malformed') as malformed_count,
    count(*) filter (kind = 'framing') as framing_count,
    min(line_no) filter (kind = 'malformed') as first_malformed
from lines group by all
