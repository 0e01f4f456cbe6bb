select access_month, entry_key, entry_value
from store_entries join {{month_homes}} using (host, hash_name)
where hash_name in ('MAR', 'APR', 'NOV')
