SELECT source_file, line_no, purchase_date, day, month, quarter, year, weekday FROM clean
