, per_category AS (
    SELECT category_name, count(*) AS n, sum(amount_brl) AS s FROM purchases GROUP BY category_name
)
SELECT category_name, n::BIGINT AS purchases, s::DECIMAL(18,2) AS total, ((sign(s) * ((2 * abs(s * 100)::HUGEINT + n) // (2 * n)))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS avg_ticket,
    ((sign((s * 100 * 100)::HUGEINT) * sign(((SELECT sum(s) FROM per_category) * 100)::HUGEINT) * ((2 * abs((s * 100 * 100)::HUGEINT) * 100 + abs(((SELECT sum(s) FROM per_category) * 100)::HUGEINT)) // (2 * abs(((SELECT sum(s) FROM per_category) * 100)::HUGEINT))))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS pct_total
FROM per_category
ORDER BY total DESC, category_name
LIMIT 10
