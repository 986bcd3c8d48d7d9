SELECT source_file, line_no, category_name FROM clean
