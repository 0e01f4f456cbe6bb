with totals as (
    select tag, owner_user_id as user_id, count(*) as answer_count, sum(coalesce(score, 0))::bigint as total_score
    from site_posts
    join (select id as parent_id, unnest({{tag_names: tags}}) as tag from site_posts where post_type_id = 1)
        using (parent_id)
    where post_type_id = 2 and owner_user_id is not null
    group by all)
select tag, (row_number() over (partition by tag order by total_score desc, user_id))::integer as place,
    user_id, display_name, reputation, answer_count, total_score
from totals left join site_users on id = user_id
qualify place <= 10
