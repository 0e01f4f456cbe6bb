-- The distinct lower-case tags of a tag list.
list_distinct(regexp_extract_all(lower($1), '[^<>]+'))
