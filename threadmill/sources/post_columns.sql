-- A post's typed columns, from its map of attributes.
{{as_integer: attributes['Id']}} as id,
{{as_integer: attributes['PostTypeId']}} as post_type_id,
{{as_integer: attributes['ParentId']}} as parent_id,
{{as_integer: attributes['AcceptedAnswerId']}} as accepted_answer_id,
{{as_time: attributes['CreationDate']}} as creation_date,
{{as_integer: attributes['Score']}} as score,
{{as_integer: attributes['ViewCount']}} as view_count,
attributes['Body'] as body,
{{as_integer: attributes['OwnerUserId']}} as owner_user_id,
attributes['OwnerDisplayName'] as owner_display_name,
{{as_integer: attributes['LastEditorUserId']}} as last_editor_user_id,
attributes['LastEditorDisplayName'] as last_editor_display_name,
{{as_time: attributes['LastEditDate']}} as last_edit_date,
{{as_time: attributes['LastActivityDate']}} as last_activity_date,
attributes['Title'] as title,
attributes['Tags'] as tags,
{{as_integer: attributes['AnswerCount']}} as answer_count,
{{as_integer: attributes['CommentCount']}} as comment_count,
{{as_integer: attributes['FavoriteCount']}} as favorite_count,
{{as_time: attributes['ClosedDate']}} as closed_date,
{{as_time: attributes['CommunityOwnedDate']}} as community_owned_date
