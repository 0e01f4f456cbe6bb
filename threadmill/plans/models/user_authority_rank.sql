with edges as materialized (
    select question.owner_user_id as source, answer.owner_user_id as target,
        count(*) over (partition by question.owner_user_id) as outgoing
    from site_posts question join site_posts answer on answer.parent_id = question.id
    where question.post_type_id = 1 and answer.post_type_id = 2 and question.owner_user_id <> answer.owner_user_id),
users as materialized (select source as user_id from edges union select target from edges),
ranks0 as materialized (select user_id, 1 / count(*) over () as authority from users),
ranks1 as materialized ({{authority_step: ranks0}}),
ranks2 as materialized ({{authority_step: ranks1}}),
ranks3 as materialized ({{authority_step: ranks2}}),
ranks4 as materialized ({{authority_step: ranks3}}),
ranks5 as materialized ({{authority_step: ranks4}}),
ranks6 as materialized ({{authority_step: ranks5}}),
ranks7 as materialized ({{authority_step: ranks6}}),
ranks8 as materialized ({{authority_step: ranks7}}),
ranks9 as materialized ({{authority_step: ranks8}})
{{authority_step: ranks9}}
