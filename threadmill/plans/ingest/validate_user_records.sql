select line_no,
    case when kind = 'malformed' then 'malformed'
        when coalesce(attributes['Id'], '') = '' then 'no_id'
        when {{as_integer: attributes['Id']}} is null then 'bad_id'
        when coalesce(attributes['Reputation'], '') = '' then 'no_reputation'
        when attributes['Reputation'] like '-%' or {{as_integer: attributes['Reputation']}} is null
            then 'bad_reputation'
        when {{as_time: attributes['LastAccessDate']}} is null then 'bad_last_access'
        else 'valid' end as status,
    line
from {{classified_lines: user_dump}} where kind <> 'framing'
