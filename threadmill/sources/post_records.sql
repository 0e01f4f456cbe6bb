-- The typed records of the post dump.
(select *, {{post_columns}} from {{classified_lines: post_dump}} where kind = 'record')
