with lines as (
    select 'user_dump' as dump_name, * from {{classified_lines: user_dump}}
    union all select 'post_dump', * from {{classified_lines: post_dump}}
    union all select 'comment_dump', * from {{classified_lines: comment_dump}})
select dump_name, attribute, count(*) as present_count, count(*) filter (text = '') as empty_count,
    count({{as_integer: text}}) as integer_count, count({{as_time: text}}) as time_count,
    max(length(text)) as max_length
from (select dump_name, unnest(map_keys(attributes)) as attribute, unnest(map_values(attributes)) as text from lines)
group by all
