-- The last record of each id among typed records.
(select * from $1 where id is not null qualify row_number() over (partition by id order by line_no desc) = 1)
