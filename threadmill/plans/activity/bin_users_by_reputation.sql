select *, case when reputation < 5000 then 'below5000' else 'above5000' end as bin
from {{post_owners}} where reputation is not null
