with wanted as (
    select {{home_host: entry_key}} as host, *
    from (select id::varchar as entry_key, reputation::varchar as new_value from site_users where reputation is not null))
select host, entry_key, entry_value as old_value, new_value,
    case when entry_value is null then 'inserted' when new_value is null then 'deleted'
        when entry_value <> new_value then 'updated' else 'unchanged' end as outcome
from ({{store_read_hash}}) full join wanted using (host, entry_key)
