SELECT holder_name, count(*)::BIGINT AS purchases, sum(amount_brl)::DECIMAL(18,2) AS total,
    ((sign(sum(amount_brl)) * ((2 * abs(sum(amount_brl) * 100)::HUGEINT + count(*)) // (2 * count(*))))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS avg_ticket,
    max(amount_brl)::DECIMAL(18,2) AS max_purchase, min(amount_brl)::DECIMAL(18,2) AS min_purchase
FROM purchases
GROUP BY holder_name
ORDER BY total DESC, holder_name
