select state, count(*) as user_count
from (
    select case when coalesce(location, '') = '' then 'Null or Empty'
        else coalesce({{us_state: location}}, 'Unknown') end as state
    from {{user_records}})
group by all
