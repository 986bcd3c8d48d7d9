SELECT source_file, line_no, amount_brl, amount_usd, fx_rate FROM clean
