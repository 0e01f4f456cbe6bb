select (dense_rank() over (order by reputation desc))::integer as place, *
from site_users where reputation >= 0
qualify place <= 10 and id = max(id) over (partition by reputation)
