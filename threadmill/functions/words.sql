-- The runs of ASCII letters after lower-casing, decoding and deleting apostrophes.
regexp_extract_all(replace({{lower_decoded: $1}}, chr(39), ''), '[a-zA-Z]+')
