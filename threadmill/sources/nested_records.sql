-- The typed posts of the nested dump, with the attribute maps of their children.
(select line_no, children, {{post_columns}}
from (
    select line_no,
        list_transform(regexp_extract_all(line, '<[^/<][^<]*>'), lambda tag: {{tag_attributes: tag; ''}}) as maps,
        maps[1] as attributes,
        maps[2:] as children
    from nested_dump
    where regexp_full_match(line, '\s*<post(\s[^<]*)?(/>|>(\s*<comments(\s[^<]*)?/>)*\s*</post>)\s*'))
where list_count(maps) = len(maps))
