{{users_with_comments: full}} where u_id is null or c_id is null
