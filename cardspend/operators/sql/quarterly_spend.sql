SELECT year, quarter, count(*)::BIGINT AS purchases, sum(amount_brl)::DECIMAL(18,2) AS total
FROM purchases
GROUP BY year, quarter
ORDER BY year NULLS LAST, quarter NULLS LAST
