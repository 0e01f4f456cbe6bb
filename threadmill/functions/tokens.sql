-- The runs of characters between ASCII white space.
regexp_extract_all($1, '[^ \t-\r]+')
