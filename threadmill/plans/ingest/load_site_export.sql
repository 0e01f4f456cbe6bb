with lines as (
    select 'user_dump' as dump_name, * from {{classified_lines: user_dump}}
    union all select 'post_dump', * from {{classified_lines: post_dump}}
    union all select 'comment_dump', * from {{classified_lines: comment_dump}}),
typed as (
    select dump_name, line_no, kind,
        {{as_integer: attributes['Id']}} as id,
        {{as_integer: attributes['PostTypeId']}} as post_type_id,
        {{as_integer: attributes[if(dump_name = 'post_dump', 'ParentId', 'PostId')]}} as parent,
        {{as_integer: attributes[if(dump_name = 'post_dump', 'OwnerUserId', 'UserId')]}} as author
    from lines where kind <> 'framing'),
screened as materialized (
    select *, case when kind = 'malformed' then kind when id is null then 'no_id'
        when line_no < max(line_no) over (partition by dump_name, id) then 'superseded' end as fault
    from typed),
sound as (select * from screened where fault is null),
posts as (
    select id from sound where dump_name = 'post_dump' and (post_type_id is distinct from 2
        or parent in (select id from sound where dump_name = 'post_dump' and post_type_id = 1))),
judged as (
    select *, coalesce(fault, if(
        dump_name = 'user_dump' or if(dump_name = 'post_dump', id, parent) in (select id from posts),
        'loaded', 'orphan')) as status
    from screened)
select dump_name, line_no, id, status,
    if(status = 'loaded' and dump_name <> 'user_dump'
        and author in (select id from sound where dump_name = 'user_dump'), author, null) as author_id
from judged
