select state, (row_number() over (partition by state order by reputation desc, id))::integer as place,
    id as user_id, display_name, reputation
from (select *, {{us_state: location}} as state from site_users)
where reputation >= 0 and state is not null
qualify place <= 10
