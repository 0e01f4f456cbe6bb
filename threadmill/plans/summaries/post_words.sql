-- Each post with the list of all words in its title and body.
(select *, {{words: text}} as words
from (select *, concat(title, ' ', regexp_replace(body, '<[^>]*>', ' ', 'g')) as text from site_posts))
