select * exclude (file_name, line, attributes, kind) from {{comment_records: comment_dump}}
