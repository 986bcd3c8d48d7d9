SELECT source_file, line_no, purchase_date, day, month, quarter, year, weekday, holder_name,
    card_last4, category_name, merchant_name, amount_brl, amount_usd, fx_rate, installment_text,
    installment_number, installment_count
FROM clean
