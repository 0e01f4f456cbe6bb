(select 'kv' || least(unsigned, 4294967296 - unsigned) % 6 || '.example'
from (select list_reduce(
    list_transform(string_split($1, ''), lambda c: ascii(c)::bigint),
    lambda h, byte: (31 * h + byte) % 4294967296, 1::bigint) as unsigned))
