{{users_with_comments: inner}}
