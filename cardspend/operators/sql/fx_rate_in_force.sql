, winners AS (
    SELECT account_id, closing_date, source_file,
        row_number() OVER (PARTITION BY account_id, closing_date ORDER BY received_at DESC, source_file DESC) AS r
    FROM loadable
), latest AS (
    SELECT c.* FROM clean c JOIN winners w ON w.source_file = c.source_file AND w.r = 1
), micros AS (
    SELECT purchase_date, sum((fx_rate * 1000000)::HUGEINT) AS s, count(*) AS n
    FROM latest WHERE amount_usd > 0 AND fx_rate > 0 AND purchase_date IS NOT NULL GROUP BY purchase_date
), rates AS (
    SELECT purchase_date AS rate_date, (2 * s + n) // (2 * n) AS r FROM micros
)
SELECT p.source_file, p.line_no, r.rate_date, (r.r::DECIMAL(30,0) * 0.000001)::DECIMAL(18,6) AS rate,
    (((2 * (p.amount_brl * 100)::HUGEINT * 1000000 + r.r) // (2 * r.r))::DECIMAL(30,0) * 0.01)::DECIMAL(18,2) AS value_usd
FROM latest p ASOF LEFT JOIN rates r ON p.purchase_date >= r.rate_date
WHERE p.amount_brl > 0
