, ordered AS (
    SELECT account_id, closing_date, source_file AS new_file,
        lag(source_file) OVER (PARTITION BY account_id, closing_date ORDER BY received_at, source_file) AS old_file
    FROM loadable
), pairs AS (
    SELECT * FROM ordered WHERE old_file IS NOT NULL
), counts AS (
    SELECT source_file, purchase_date, holder_name, card_last4, category_name, merchant_name, installment_text, amount_usd, fx_rate, amount_brl, count(*) AS c FROM delivered GROUP BY source_file, purchase_date, holder_name, card_last4, category_name, merchant_name, installment_text, amount_usd, fx_rate, amount_brl
), signed AS (
    SELECT p.account_id, p.closing_date, p.old_file, p.new_file, c.purchase_date, c.holder_name, c.card_last4, c.category_name, c.merchant_name, c.installment_text, c.amount_usd, c.fx_rate, c.amount_brl, c.c AS d
    FROM pairs p JOIN counts c ON c.source_file = p.new_file
    UNION ALL
    SELECT p.account_id, p.closing_date, p.old_file, p.new_file, c.purchase_date, c.holder_name, c.card_last4, c.category_name, c.merchant_name, c.installment_text, c.amount_usd, c.fx_rate, c.amount_brl, -c.c AS d
    FROM pairs p JOIN counts c ON c.source_file = p.old_file
)
SELECT account_id, closing_date, old_file, new_file, purchase_date, holder_name, card_last4, category_name, merchant_name, installment_text, amount_usd, fx_rate, amount_brl, sum(d)::BIGINT AS delta
FROM signed
GROUP BY account_id, closing_date, old_file, new_file, purchase_date, holder_name, card_last4, category_name, merchant_name, installment_text, amount_usd, fx_rate, amount_brl
HAVING sum(d) <> 0
