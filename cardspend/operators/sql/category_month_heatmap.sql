SELECT year, month, category_name, sum(amount_brl)::DECIMAL(18,2) AS total
FROM purchases
GROUP BY year, month, category_name
ORDER BY year NULLS LAST, month NULLS LAST, total DESC, category_name
