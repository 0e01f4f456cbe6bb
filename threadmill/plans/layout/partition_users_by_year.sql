select year(last_access_date)::integer as access_year, line_no, line
from {{user_records}} where last_access_date is not null
