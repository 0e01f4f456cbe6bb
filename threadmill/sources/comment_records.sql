-- The typed records of a comment dump.
(select *, {{comment_columns}} from {{classified_lines: $1}} where kind = 'record')
