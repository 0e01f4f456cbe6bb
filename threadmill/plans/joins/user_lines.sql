-- The user dump's lines that have a key.
(select id as user_id, line_no as user_line_no, line as user_line, reputation from {{user_records}} where id is not null)
