with waits as (
    select question.tags, min(epoch_us(answer.creation_date) - epoch_us(question.creation_date)) / 1e6 as delay
    from site_posts question
    left join (from site_posts where post_type_id = 2) answer
        on answer.parent_id = question.id and answer.creation_date >= question.creation_date
    where question.post_type_id = 1 and question.creation_date is not null
    group by question.id, question.tags)
select tag, count(*) as question_count, count(delay) as answered_count,
    quantile_cont(delay, 0.5) as median_seconds, quantile_cont(delay, 0.9) as p90_seconds
from (select unnest({{tag_names: tags}}) as tag, delay from waits)
group by all
