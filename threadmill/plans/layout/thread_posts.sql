-- The questions among some posts and the posts under them, each with its role and the id of its question.
(select *, if(post_type_id = 1, id, parent_id) as question_id, if(post_type_id = 1, 'question', 'answer') as role
from $1 where post_type_id = 1 or post_type_id <> 1 and parent_id in (select id from $1 where post_type_id = 1))
