SELECT source_file, line_no, holder_name FROM clean
