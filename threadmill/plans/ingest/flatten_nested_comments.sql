with children as (
    select line_no, id as enclosing_id, unnest(children) as attributes, generate_subscripts(children, 1) as child_no
    from {{nested_records}})
select line_no, child_no::integer as child_no, enclosing_id as post_id, id as comment_id,
    score, text, creation_date, user_id, user_display_name
from (select *, {{comment_columns}} from children)
