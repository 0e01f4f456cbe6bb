with uses as (
    select line_no, id, line, unnest(list_distinct({{tokens: text}})) as token from {{comment_records: flagged_dump}})
select a.line_no as left_line_no, b.line_no as right_line_no, a.id as left_id, b.id as right_id,
    list(token order by token) as shared_tokens, a.line as left_line, b.line as right_line
from uses a join uses b using (token)
where a.id <> b.id
group by all having count(*) >= 3
