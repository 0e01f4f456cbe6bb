-- The names of the bins that a post belongs in.
list_concat(
    list_transform(
        list_intersect({{tag_names: tags}}, ['wheels', 'chain', 'weight', 'pedals']), lambda tag: tag || '-tag'),
    case when tags is not null and contains(lower(body), 'bike') then ['bike-post'] else [] end)
