, seen AS (
    SELECT account_id, holder_name, card_last4, merchant_name, purchase_date, installment_count, amount_brl,
        max(installment_number) AS last_seen, max_by(closing_date, (installment_number, closing_date)) AS closed
    FROM clean
    WHERE purchase_date IS NOT NULL AND installment_count >= 2 AND installment_number BETWEEN 1 AND installment_count
    GROUP BY ALL
), due AS (
    SELECT *, unnest(range(last_seen + 1, installment_count + 1)) AS number FROM seen
)
SELECT account_id, holder_name, card_last4, merchant_name, purchase_date, installment_count, amount_brl,
    number::INTEGER AS installment_number,
    year(date_trunc('month', closed) + to_months((number - last_seen)::INTEGER))::INTEGER AS billing_year,
    month(date_trunc('month', closed) + to_months((number - last_seen)::INTEGER))::INTEGER AS billing_month
FROM due
