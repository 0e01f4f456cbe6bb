-- All columns of the users and of the signed comments, under the given kind of join.
select *
from (select columns('(.*)') as 'u_\1' from site_users)
$1 join (select columns('(.*)') as 'c_\1' from site_comments where user_id is not null) on u_id = c_user_id
