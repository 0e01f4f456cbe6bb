-- The hour and length of each of the dump's comments.
(select hour(creation_date)::integer as hour_of_day, length(text) as text_length
from {{comment_records: comment_dump}} where text is not null and creation_date is not null)
