select key_text, line from ({{key_lines_by_attribute}})
