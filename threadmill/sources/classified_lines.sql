-- A table of lines with each line's kind and each record's attributes.
(select line_no, file_name, line,
    case when regexp_matches(element, '^<row[\s/]') and ends_with(element, '/>')
        then {{tag_attributes: element; ' '}} end as attributes,
    case when attributes is not null then 'record'
        when starts_with(element, '<row') then 'malformed' else 'framing' end as kind
from (select *, {{trimmed: line}} as element from $1))
