{{flatten_paged_comments}}
