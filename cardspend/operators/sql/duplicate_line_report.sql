, all_lines AS (
    SELECT l.*
    FROM statement_lines l JOIN loadable f USING (source_file)
)
SELECT source_file, min(line_no)::INTEGER AS first_line_no, count(DISTINCT line_no)::BIGINT AS line_numbers,
    count(*)::BIGINT AS copies
FROM all_lines
GROUP BY source_file, purchase_date, holder_name, card_last4, category_name, merchant_name, installment_text, amount_usd, fx_rate, amount_brl
HAVING count(*) >= 2
