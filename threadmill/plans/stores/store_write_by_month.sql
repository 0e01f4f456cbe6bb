with written as (
    select host, hash_name, id::varchar as entry_key, arg_max(reputation, line_no)::varchar as entry_value
    from {{user_records}} join {{month_homes}} on access_month = month(last_access_date)
    where id is not null and reputation is not null
    group by all)
select * from written
union all
select * from store_entries anti join written using (host, hash_name, entry_key)
where hash_name in (select hash_name from {{month_homes}})
