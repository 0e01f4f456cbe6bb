select * replace (child_no::bigint as child_no) from (select * exclude (line_no) from ({{flatten_nested_comments}}))
