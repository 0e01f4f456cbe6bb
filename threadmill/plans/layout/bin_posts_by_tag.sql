select unnest({{post_bins}}) as bin, line_no, line from {{post_records}}
