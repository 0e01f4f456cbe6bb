-- The comment dump's lines, with or without a key.
(select user_id, line_no as comment_line_no, line as comment_line from {{comment_records: comment_dump}})
