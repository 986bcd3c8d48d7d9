, winners AS (
    SELECT account_id, closing_date, source_file,
        row_number() OVER (PARTITION BY account_id, closing_date ORDER BY received_at DESC, source_file DESC) AS r
    FROM loadable
), bills AS (
    SELECT w.account_id, w.closing_date,
        coalesce(sum(c.amount_brl) FILTER (c.amount_brl > 0), 0)::DECIMAL(18,2) AS purchases_total,
        coalesce(sum(c.amount_brl) FILTER (c.amount_brl < 0), 0)::DECIMAL(18,2) AS credits_total
    FROM winners w LEFT JOIN clean c USING (source_file)
    WHERE w.r = 1
    GROUP BY w.account_id, w.closing_date
)
SELECT b.account_id, b.closing_date,
    coalesce((SELECT sum(e.purchases_total + e.credits_total) FROM bills e
              WHERE e.account_id = b.account_id AND e.closing_date < b.closing_date), 0)::DECIMAL(18,2) AS opening_balance,
    b.purchases_total, b.credits_total,
    (SELECT sum(e.purchases_total + e.credits_total) FROM bills e
     WHERE e.account_id = b.account_id AND e.closing_date <= b.closing_date)::DECIMAL(18,2) AS closing_balance
FROM bills b
