-- Each owner of the post dump, with their last reputation in the user dump.
(select user_id, post_count, reputation
from (select owner_user_id as user_id, count(*) as post_count from {{post_records}} group by all)
left join (
    select id as user_id, arg_max(reputation, line_no) as reputation
    from {{user_records}} where reputation is not null group by all) using (user_id)
where user_id is not null)
