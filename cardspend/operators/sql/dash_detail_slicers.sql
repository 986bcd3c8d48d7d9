, settings AS (
    SELECT CASE WHEN h.pick THEN holder_name END AS holder_choice, CASE WHEN y.pick THEN year END AS year_choice, p.*
    FROM purchases p, (VALUES (true), (false)) h(pick), (VALUES (true), (false)) y(pick)
    WHERE NOT (y.pick AND p.year IS NULL)
), shown AS (
    SELECT 'holder_month' AS visual, holder_choice, year_choice, holder_name AS label, year, month, amount_brl FROM settings
    UNION ALL SELECT 'holder', holder_choice, year_choice, holder_name, NULL, NULL, amount_brl FROM settings
    UNION ALL SELECT 'payment', holder_choice, year_choice, CASE WHEN installment_count = 1 THEN 'À Vista' ELSE 'Parcelado' END, NULL, NULL, amount_brl FROM settings
    UNION ALL SELECT 'weekday', holder_choice, year_choice, weekday, NULL, NULL, amount_brl FROM settings
    UNION ALL SELECT 'merchant', holder_choice, year_choice, merchant_name, NULL, NULL, amount_brl FROM settings
), sums AS (
    SELECT visual, holder_choice, year_choice, label, year, month, count(*)::BIGINT AS purchases, sum(amount_brl)::DECIMAL(18,2) AS total
    FROM shown GROUP BY visual, holder_choice, year_choice, label, year, month
), ranked AS (
    SELECT *, sum(total) OVER (PARTITION BY visual, holder_choice, year_choice) AS whole,
        row_number() OVER (PARTITION BY visual, holder_choice, year_choice ORDER BY total DESC, label) AS r
    FROM sums
)
SELECT visual, holder_choice, year_choice, label, year, month, purchases, total,
    (((200 * total + purchases)::HUGEINT // (2 * purchases))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS avg_ticket,
    total::DOUBLE / whole::DOUBLE AS share
FROM ranked WHERE visual <> 'merchant' OR r <= 10
