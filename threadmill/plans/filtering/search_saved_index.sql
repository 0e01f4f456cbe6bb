with asked(search_no, text) as (
    values (1, 'chain lube'), (2, 'Rim, SPOKE rim'), (3, 'can''t ride'), (4, 'the bike'), (5, 'chain zzzz'), (6, '26')),
searches as materialized (select search_no, {{words: text}} as wanted from asked),
posts as materialized {{post_words}}
select search_no, id as post_id, post_type_id, creation_date, title, body
from searches join posts on len(wanted) > 0 and list_has_all(words, wanted)
