-- The host and hash of each month.
(select month::integer as access_month, upper(strftime(make_date(2000, month, 1), '%b')) as hash_name,
    'kv' || (month - 1) // 2 || '.example' as host
from range(1, 13) months(month))
