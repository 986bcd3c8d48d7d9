SELECT source_file, line_no, purchase_date FROM clean
