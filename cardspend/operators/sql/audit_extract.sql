, per_file AS (
    SELECT f.source_file, count(c.line_no) AS n
    FROM loadable f LEFT JOIN clean c USING (source_file)
    GROUP BY f.source_file
)
SELECT source_file, n::BIGINT AS lines, 1::BIGINT AS files FROM per_file
UNION ALL
SELECT NULL, sum(n)::BIGINT, count(*)::BIGINT FROM per_file
