-- One iteration of PageRank, from the named ranks.
select user_id,
    (0.15 + 0.85 * (select coalesce(sum(authority), 0) from $1 where user_id not in (select source from edges)))
        / (select count(*) from users) + 0.85 * coalesce(received, 0) as authority
from users left join (
    select target as user_id, sum(authority / outgoing) as received
    from edges join $1 on user_id = source group by target) using (user_id)
