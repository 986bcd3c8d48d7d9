, monthly AS (
    SELECT year, month, year * 12 + month - 1 AS m, sum(amount_brl) AS total
    FROM purchases WHERE year IS NOT NULL GROUP BY year, month
)
SELECT a.year, a.month, a.total::DECIMAL(18,2) AS total, b.total::DECIMAL(18,2) AS prev_total,
    (a.total - b.total)::DECIMAL(18,2) AS change,
    CASE WHEN b.total IS NOT NULL THEN ((sign(((a.total - b.total) * 100 * 100)::HUGEINT) * sign((b.total * 100)::HUGEINT) * ((2 * abs(((a.total - b.total) * 100 * 100)::HUGEINT) * 100 + abs((b.total * 100)::HUGEINT)) // (2 * abs((b.total * 100)::HUGEINT))))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) END AS pct_change
FROM monthly a LEFT JOIN monthly b ON b.m = a.m - 1
ORDER BY a.year, a.month
