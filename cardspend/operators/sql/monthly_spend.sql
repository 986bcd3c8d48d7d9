SELECT year, month, count(*)::BIGINT AS purchases, sum(amount_brl)::DECIMAL(18,2) AS total,
    ((sign(sum(amount_brl)) * ((2 * abs(sum(amount_brl) * 100)::HUGEINT + count(*)) // (2 * count(*))))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS avg_ticket
FROM purchases
GROUP BY year, month
ORDER BY year NULLS LAST, month NULLS LAST
