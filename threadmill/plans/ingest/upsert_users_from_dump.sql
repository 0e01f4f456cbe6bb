with changes as (
    select * exclude (line_no, file_name, line, attributes, kind) from {{user_records}}
    where id is not null
    qualify row_number() over (partition by id order by line_no desc) = 1)
select *, case when id not in (select id from site_users) then 'inserted'
    when id in (select id from (from changes intersect from site_users)) then 'unchanged'
    else 'updated' end as outcome
from changes
union all
select *, 'untouched' from site_users where id not in (select id from changes)
