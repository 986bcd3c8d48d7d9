SELECT holder_name, sum(amount_brl)::DECIMAL(18,2) AS total_spend,
    sum(amount_brl)::DOUBLE / (SELECT sum(amount_brl) FROM purchases)::DOUBLE AS share
FROM purchases
GROUP BY holder_name
ORDER BY total_spend DESC, holder_name
