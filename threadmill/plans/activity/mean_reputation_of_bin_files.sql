select folder as bin, count(*) as counted_lines, avg(field::double) as mean_reputation
from (select folder, trim(string_split(line, chr(9))[3], ' ') as field from old_bin_lines)
where regexp_full_match(field, '-?\d+(\.\d+)?')
group by all
