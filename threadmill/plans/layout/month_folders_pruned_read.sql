select id as user_id, month(last_access_date)::integer as access_month, reputation
from site_users where reputation is not null and access_month in (1, 2, 7)
