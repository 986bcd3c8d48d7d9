, months AS (
    SELECT account_id, unnest(generate_series(date_trunc('month', min(closing_date)), date_trunc('month', max(closing_date)), INTERVAL 1 MONTH)) AS m
    FROM classified GROUP BY account_id
)
SELECT m.account_id, year(m.m)::INTEGER AS year, month(m.m)::INTEGER AS month, count(c.source_file)::BIGINT AS rejected_files
FROM months m LEFT JOIN classified c ON c.account_id = m.account_id AND date_trunc('month', c.closing_date) = m.m
GROUP BY m.account_id, m.m
HAVING count(c.source_file) FILTER (c.status IN ('ok', 'empty')) = 0
