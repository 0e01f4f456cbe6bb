{{users_with_comments: right}}
