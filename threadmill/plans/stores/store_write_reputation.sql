with hashed as (
    select id::varchar as entry_key, arg_max(reputation, line_no)::varchar as entry_value
    from {{user_records}} where id is not null and reputation is not null group by all),
written as (select {{home_host: entry_key}} as host, entry_key, entry_value from hashed)
select * from written
union all
select * from ({{store_read_hash}}) anti join written using (host, entry_key)
