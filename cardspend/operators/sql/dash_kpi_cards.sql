, per_year AS (
    SELECT year, sum(amount_brl) FILTER (WHERE amount_brl > 0) AS s,
        nullif(count(*) FILTER (WHERE amount_brl > 0), 0) AS n
    FROM wide GROUP BY year
)
SELECT year, s::DECIMAL(18,2) AS total_spend, n::BIGINT AS purchase_count,
    CASE WHEN n IS NOT NULL THEN ((sign(s) * ((2 * abs(s * 100)::HUGEINT + n) // (2 * n)))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) END AS avg_ticket
FROM per_year
ORDER BY year NULLS LAST
