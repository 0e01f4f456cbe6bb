with comments as (select distinct * from site_comments),
links as (
    select 'comment_user' as link_name, user_id as key, user_id in (select id from site_users) as found from comments
    union all select 'comment_post', post_id, post_id in (select id from site_posts) from comments
    union all select 'post_owner', owner_user_id, owner_user_id in (select id from site_users) from site_posts
    union all select 'answer_question', parent_id, parent_id in (select id from site_posts where post_type_id = 1)
        from site_posts where post_type_id = 2
    union all select 'question_accepted', accepted_answer_id,
        accepted_answer_id in (select id from site_posts where post_type_id = 2)
        from site_posts where post_type_id = 1)
select wanted.link_name, count(links.link_name) as source_rows,
    count(links.link_name) filter (key is null) as null_rows,
    count(key) filter (not found) as orphan_rows,
    count(distinct key) filter (not found) as orphan_keys
from unnest(['comment_user', 'comment_post', 'post_owner', 'answer_question', 'question_accepted']) wanted(link_name)
left join links on links.link_name = wanted.link_name
group by all
