select word, count(*) as occurrences
from (select unnest({{words: text}}) as word from {{comment_records: comment_dump}})
group by all
