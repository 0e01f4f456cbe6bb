with recursive worded as (
    select doc_id, regexp_extract_all({{ascii_lower: text}}, '[^\x20\x09-\x0D]+') as words from documents
), shingles as (
    select distinct doc_id, array_to_string(words[place:place + 4], ' ') as shingle
    from (select *, unnest(generate_series(1, greatest(len(words) - 4, 1))) as place from worded where len(words) > 0)
), sizes as (
    select doc_id, count(shingle) as n from documents left join shingles using (doc_id) group by doc_id
), common as (
    select one.doc_id as a, other.doc_id as b, count(*) as n
    from shingles one join shingles other using (shingle) group by all
), links as (
    select a, b from common join sizes one on one.doc_id = a join sizes other on other.doc_id = b
    where 100 * common.n >= 75 * (one.n + other.n - common.n)
), reachable(doc_id, reached) as (
    select doc_id, doc_id from documents
    union
    select doc_id, b from reachable join links on a = reached
)
select doc_id, n as n_shingles, min(reached) as component_id, doc_id = min(reached) as kept
from reachable join sizes using (doc_id) group by doc_id, n
