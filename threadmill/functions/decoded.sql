-- The text with numeric escapes, and the entities of a map, decoded in one pass.
case when contains($1, '&') then array_to_string(list_transform(
    regexp_extract_all($1, '&#?\w+;|[^&]+|&'),
    lambda piece: coalesce(try(chr(case
        when regexp_full_match(piece, '&#\d+;') then try_cast(piece[3:-2] as integer)
        when regexp_full_match(piece, '&#x[[:xdigit:]]+;') then try_cast('0' || piece[3:-2] as integer)
        when regexp_full_match(piece, '&\w+;') then $2[piece[2:-2]]
    end)), piece)), '') else $1 end
