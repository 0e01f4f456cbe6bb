with uses as (select post_id, unnest({{words: text}}) as word from (select distinct * from site_comments)),
commonest as (select word from uses group by word order by count(*) desc, word limit 200),
tagged as (select id, unnest({{tag_names: tags}}) as tag from site_posts where post_type_id = 1)
select tag, (row_number() over (partition by tag order by count(*) desc, word))::integer as place,
    word, count(*) as occurrences
from uses
join site_posts post on post.id = uses.post_id
join tagged on tagged.id = case post.post_type_id when 1 then post.id when 2 then post.parent_id end
where word not in (from commonest)
group by tag, word
qualify place <= 10
