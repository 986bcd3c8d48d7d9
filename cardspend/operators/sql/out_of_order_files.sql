, overtaking AS (
    SELECT f.source_file, count(*) AS overtaken
    FROM statement_files f JOIN statement_files g
      ON g.account_id = f.account_id AND g.closing_date > f.closing_date AND g.received_at < f.received_at
    GROUP BY f.source_file
)
SELECT f.source_file, f.account_id, f.closing_date, f.received_at, o.overtaken::BIGINT AS overtaken,
    (f.received_at::DATE - f.closing_date)::INTEGER AS lag_days
FROM statement_files f JOIN overtaking o USING (source_file)
