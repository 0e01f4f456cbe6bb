with uses as (
    select id, post_id, unnest(list_distinct({{tokens: text}})) as token from (select distinct * from site_comments))
select a.id as left_id, b.id as right_id, post_id, list(token order by token) as shared_tokens
from uses a join uses b using (post_id, token)
where a.id < b.id
group by all having count(*) >= 3
