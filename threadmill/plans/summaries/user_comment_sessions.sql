with marked as (
    select user_id, creation_date,
        creation_date > lag(creation_date) over (partition by user_id order by creation_date) + interval 30 minute
            as after_pause
    from (select distinct * from site_comments) where user_id is not null and creation_date is not null)
select user_id, min(creation_date) as session_start, max(creation_date) as session_end, count(*) as comment_count
from (select *, count(*) filter (after_pause) over (partition by user_id order by creation_date) as burst from marked)
group by user_id, burst
