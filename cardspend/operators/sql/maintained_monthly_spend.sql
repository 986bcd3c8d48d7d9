, batches AS (
    SELECT DISTINCT date_trunc('month', received_at)::DATE AS batch_month FROM loadable
), standing AS (
    SELECT b.batch_month, f.source_file
    FROM batches b JOIN loadable f ON date_trunc('month', f.received_at)::DATE <= b.batch_month
    QUALIFY row_number() OVER (PARTITION BY b.batch_month, f.account_id, f.closing_date ORDER BY f.received_at DESC, f.source_file DESC) = 1
), figures AS (
    SELECT s.batch_month, c.year, c.month, count(*) AS n, sum(c.amount_brl) AS total
    FROM standing s JOIN clean c USING (source_file) WHERE c.amount_brl > 0 GROUP BY ALL
), months AS (
    SELECT DISTINCT year, month FROM figures
), series AS (
    SELECT b.batch_month, m.year, m.month, coalesce(f.n, 0) AS n, coalesce(f.total, 0) AS total
    FROM batches b CROSS JOIN months m LEFT JOIN figures f
        ON f.batch_month = b.batch_month AND f.year IS NOT DISTINCT FROM m.year AND f.month IS NOT DISTINCT FROM m.month
), changes AS (
    SELECT *, n - coalesce(lag(n) OVER w, 0) AS more, total - coalesce(lag(total) OVER w, 0) AS change
    FROM series WINDOW w AS (PARTITION BY year, month ORDER BY batch_month)
)
SELECT batch_month, year, month, n::BIGINT AS purchases, total::DECIMAL(18,2) AS total, change::DECIMAL(18,2) AS change
FROM changes WHERE more <> 0 OR change <> 0
