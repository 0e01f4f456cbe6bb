with askers as (
    select tag, list_distinct(list(owner_user_id)) as users
    from (select unnest({{tag_names: tags}}) as tag, owner_user_id from site_posts where post_type_id = 1)
    group by all)
select a.tag as left_tag, b.tag as right_tag, len(a.users) as left_askers, len(b.users) as right_askers,
    len(list_intersect(a.users, b.users)) as shared_askers
from askers a, askers b
