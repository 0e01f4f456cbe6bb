-- A comment's typed columns, from its map of attributes.
{{as_integer: attributes['Id']}} as id,
{{as_integer: attributes['PostId']}} as post_id,
{{as_integer: attributes['Score']}} as score,
attributes['Text'] as text,
{{as_time: attributes['CreationDate']}} as creation_date,
attributes['UserDisplayName'] as user_display_name,
{{as_integer: attributes['UserId']}} as user_id
