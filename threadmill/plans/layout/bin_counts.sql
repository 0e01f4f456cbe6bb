select bin, count(line) as reported_rows, count(line) as written_rows
from unnest(['wheels-tag', 'chain-tag', 'weight-tag', 'pedals-tag', 'bike-post']) bins(bin)
left join ({{bin_posts_by_tag}}) using (bin)
group by all
