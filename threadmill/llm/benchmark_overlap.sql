with worded as (
    select doc_id, regexp_extract_all({{ascii_lower: text}}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words from documents
), items as (
    select item_id::varchar as item_id,
        regexp_extract_all({{ascii_lower: text}}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from benchmark
), windows as (
    select distinct item_id, least(len(words), 10) as width, array_to_string(words[place:place + 9], ' ') as passage
    from (select *, unnest(generate_series(1, greatest(len(words) - 9, 1))) as place from items where len(words) > 0)
), widened as (
    select *, unnest((select list(distinct width) from windows)) as width from worded
), stretches as (
    select doc_id, width, unnest(generate_series(1, len(words) - width + 1)) as place,
        unnest([array_to_string(words[p:p + width - 1], ' ') for p in generate_series(1, len(words) - width + 1)]) as passage
    from widened
), hits as (
    select doc_id, item_id, unnest(range(place, place + width)) as word from stretches join windows using (width, passage)
), totals as (
    select doc_id, count(distinct word) as n_hit, count(distinct item_id) as n_items,
        string_agg(distinct item_id, ',' order by item_id) as listed
    from hits group by doc_id
)
select doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
    sha256(coalesce(listed, '')) as items_sha256, totals.n_hit is not null as contaminated
from worded left join totals using (doc_id)
