SELECT count(*)::BIGINT AS transactions,
    sum(amount_brl)::DECIMAL(18,2) AS net_total,
    ((sign(sum(amount_brl)) * ((2 * abs(sum(amount_brl) * 100)::HUGEINT + count(*)) // (2 * count(*))))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS avg_amount,
    max(amount_brl)::DECIMAL(18,2) AS max_amount,
    min(amount_brl)::DECIMAL(18,2) AS min_amount,
    count(DISTINCT holder_id)::BIGINT AS cards,
    count(DISTINCT category_id)::BIGINT AS categories,
    count(*) FILTER (WHERE amount_brl < 0)::BIGINT AS refunds,
    sum(amount_brl) FILTER (WHERE amount_brl < 0)::DECIMAL(18,2) AS refund_total
FROM fact_transaction
