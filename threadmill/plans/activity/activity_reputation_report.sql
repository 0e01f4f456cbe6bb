select bin, count(*) as owner_count, count(reputation) as rated_owners, avg(reputation) as mean_reputation
from ({{bin_users_by_activity}})
group by bin having rated_owners > 0
