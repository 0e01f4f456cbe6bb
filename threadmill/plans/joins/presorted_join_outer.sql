{{users_with_comments: full}}
