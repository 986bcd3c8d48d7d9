SELECT source_file, line_no, purchase_date, holder_name, card_last4, category_name, merchant_name, installment_text, amount_usd, fx_rate, amount_brl FROM delivered
