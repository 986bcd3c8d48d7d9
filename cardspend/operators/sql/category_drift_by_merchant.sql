, pairs AS (
    SELECT merchant_name, category_name, count(*) AS lines
    FROM clean
    WHERE category_name <> 'Não categorizado' AND merchant_name NOT IN ('Não informado', '')
    GROUP BY merchant_name, category_name
), per_merchant AS (
    SELECT *, count(*) OVER (PARTITION BY merchant_name) AS cats, sum(lines) OVER (PARTITION BY merchant_name) AS total
    FROM pairs
)
SELECT merchant_name, category_name, lines::BIGINT AS lines, (lines::DOUBLE / total::DOUBLE) AS share
FROM per_merchant WHERE cats >= 2
