{{join_users_comments_inner}}
