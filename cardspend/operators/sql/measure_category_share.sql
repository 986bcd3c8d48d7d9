, cells AS (
    SELECT year, category_name, sum(amount_brl) FILTER (WHERE amount_brl > 0) AS total_spend
    FROM wide GROUP BY year, category_name
)
SELECT year, category_name, total_spend::DECIMAL(18,2) AS total_spend,
    total_spend::DOUBLE / (sum(total_spend) OVER (PARTITION BY year))::DOUBLE AS category_share
FROM cells
