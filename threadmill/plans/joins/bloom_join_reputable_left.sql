{{users_with_comments: left}} where u_reputation > 1500
