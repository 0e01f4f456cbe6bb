select host, entry_key, entry_value from store_entries
where hash_name = 'reputation' and regexp_full_match(host, 'kv[0-5]\.example')
