select user_id, user_line, comment_line from ({{join_users_comments_inner}})
