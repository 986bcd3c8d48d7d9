SELECT source_file, line_no, transaction_id FROM keyed
