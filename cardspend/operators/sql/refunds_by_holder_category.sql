SELECT holder_name, category_name, count(*)::BIGINT AS refunds, sum(amount_brl)::DECIMAL(18,2) AS refund_total
FROM wide
WHERE amount_brl < 0
GROUP BY holder_name, category_name
ORDER BY refund_total, holder_name, category_name
