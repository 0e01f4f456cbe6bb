case when regexp_full_match($1, '-?\d+') then try_cast($1 as bigint) end
