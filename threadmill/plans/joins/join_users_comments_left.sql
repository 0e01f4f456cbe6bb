{{users_with_comments: left}}
