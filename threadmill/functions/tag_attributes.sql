-- The map of a start tag's attributes, null unless they are well-formed. The given characters are trimmed.
case when regexp_full_match($1, '<\w+(\s+[\pL_:][\pL\d_:.-]*\s*=\s*('
        || '"([^"<&\x00-\x08\x0B\x0C\x0E-\x1F]|&(lt|gt|amp|quot|apos|#\d+|#x[[:xdigit:]]+);)*"|'
        || '\x27([^\x27<&\x00-\x08\x0B\x0C\x0E-\x1F]|&(lt|gt|amp|quot|apos|#\d+|#x[[:xdigit:]]+);)*\x27'
        || '))*\s*/?>')
    then try(map(
        regexp_extract_all($1, '\s([^\s=]+)\s*=\s*("[^"]*"|\x27[^\x27]*\x27)', 1),
        list_transform(
            regexp_extract_all($1, '\s([^\s=]+)\s*=\s*("[^"]*"|\x27[^\x27]*\x27)', 2),
            lambda quoted: {{decoded: trim(quoted[2:-2], $2); map(['lt', 'gt', 'amp', 'quot', 'apos'], [60, 62, 38, 34, 39])}}
        )))
end
