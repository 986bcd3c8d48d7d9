SELECT merchant_name, count(*)::BIGINT AS visits, sum(amount_brl)::DECIMAL(18,2) AS total,
    ((sign(sum(amount_brl)) * ((2 * abs(sum(amount_brl) * 100)::HUGEINT + count(*)) // (2 * count(*))))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS avg_ticket
FROM purchases
GROUP BY merchant_name
ORDER BY total DESC, merchant_name
LIMIT 10
