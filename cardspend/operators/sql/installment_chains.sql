SELECT account_id, holder_name, card_last4, merchant_name, purchase_date, installment_count, amount_brl,
    count(DISTINCT installment_number)::BIGINT AS seen,
    min(installment_number)::INTEGER AS first_seen,
    max(installment_number)::INTEGER AS last_seen,
    count(DISTINCT installment_number) = installment_count AS complete
FROM clean
WHERE purchase_date IS NOT NULL AND installment_count >= 2 AND installment_number BETWEEN 1 AND installment_count
GROUP BY account_id, holder_name, card_last4, merchant_name, purchase_date, installment_count, amount_brl
