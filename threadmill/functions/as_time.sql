case when regexp_full_match($1, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}') and $1 >= '0001'
    then try_cast($1 as timestamp) end
