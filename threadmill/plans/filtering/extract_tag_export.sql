with user_rows as {{user_records}}, post_rows as {{post_records}}, comment_rows as {{comment_records: comment_dump}},
posts as {{last_records: post_rows}},
questions as (
    from posts where post_type_id = 1 and list_has_any({{tag_names: tags}}, ['wheels', 'chain', 'weight', 'pedals'])),
kept_posts as (from questions union all from posts where post_type_id <> 1 and parent_id in (select id from questions)),
kept_comments as (from {{last_records: comment_rows}} where post_id in (select id from kept_posts)),
authors as (
    select unnest([owner_user_id, last_editor_user_id]) from kept_posts union select user_id from kept_comments)
select 'user_dump' as dump_name, id, line_no, line from {{last_records: user_rows}} where id in (from authors)
union all select 'post_dump', id, line_no, line from kept_posts
union all select 'comment_dump', id, line_no, line from kept_comments
