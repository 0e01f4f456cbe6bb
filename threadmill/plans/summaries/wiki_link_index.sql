select url, list(id order by id) as post_ids
from (
    select id,
        unnest(regexp_extract_all({{lower_decoded: body}}, 'https?://[a-z]+\.pedia\.example/wiki/[^# \t-\r"<>]+')) as url
    from {{post_records}} where post_type_id is distinct from 1 and id is not null)
group by all
