select comments.id as comment_id, post_id, user_id, comments.creation_date,
    list(distinct token order by token) as hot_tokens, reputation
from (select *, unnest({{tokens: text}}) as token from site_comments) comments
left join site_users on site_users.id = user_id
where token in (select word from hot_words)
group by all
