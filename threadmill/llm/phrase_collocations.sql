with pieces as (
    select coalesce(lang, 'und') as lang, regexp_extract_all(piece, '[^\x20\x09]+') as words
    from (select lang, unnest(regexp_split_to_array({{ascii_lower: text}}, '[.,;:!?\x0A-\x0D]')) piece from documents)
), places as (
    select lang, words, unnest(generate_series(1, len(words))) as place from pieces
), counts as (
    select lang, words[place : place + size - 1] as words, count(*) as f
    from places, (values (1), (2), (3)) sizes(size)
    where place + size - 1 <= len(words)
    group by all
), candidates as (
    select * from counts where len(words) > 1 and f >= 10
), cuts as (
    select *, unnest(generate_series(1, len(words) - 1)) as k from candidates
), scored as (
    select c.lang, c.words, c.f as a, head.f as l, tail.f as r,
        (1000000::hugeint * c.f * c.f // (head.f::hugeint * tail.f))::bigint as score
    from cuts c
    join counts head on head.lang = c.lang and head.words = c.words[1 : k]
    join counts tail on tail.lang = c.lang and tail.words = c.words[k + 1 :]
    qualify row_number() over (partition by c.lang, c.words order by score, k) = 1
), inside as (
    select lang, unnest([words[1 : 2], words[2 : 3]]) as words, f from candidates where len(words) = 3
), standing as (
    select *, array_to_string(words, ' ') as phrase from scored s
    where not exists (select 1 from inside i where i.lang = s.lang and i.words = s.words and 100 * i.f >= 50 * s.a)
)
select lang, row_number() over (partition by lang order by score desc, a desc, phrase) as rank,
    phrase, a, l, r, n, score
from standing join (select lang, count(*) as n from places group by lang) using (lang)
qualify rank <= 2000
