SELECT holder_name, year, month, count(*)::BIGINT AS purchases, sum(amount_brl)::DECIMAL(18,2) AS total
FROM purchases
GROUP BY holder_name, year, month
ORDER BY holder_name, year NULLS LAST, month NULLS LAST
