with recursive comments as materialized (
    select id, text from {{comment_records: flagged_dump}} where id is not null
    qualify row_number() over (partition by id order by line_no desc) = 1),
uses as (select id, unnest(list_distinct({{tokens: text}})) as token from comments),
links as materialized (
    select a.id, b.id as other from uses a join uses b using (token) group by all having count(*) >= 3),
reached(id, origin) as (
    select id, id from comments
    union
    select other, origin from reached join links using (id) where origin < other)
select id as comment_id, min(origin) as group_id, count(*) over (partition by min(origin)) as group_size
from reached group by id
