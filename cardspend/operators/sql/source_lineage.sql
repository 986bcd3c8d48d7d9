SELECT source_file, regexp_extract(source_file, '([^/]*)$', 1) AS file_name, account_id, line_no FROM kept
