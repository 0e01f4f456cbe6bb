select line_no, line from post_dump where regexp_full_match({{trimmed: line}}, '<row [^>]*?/>')
