SELECT c.category_name, sum(p.amount_brl)::DECIMAL(18,2) AS total_spend,
    nullif(count(p.amount_brl), 0)::BIGINT AS purchase_count
FROM dim_category c LEFT JOIN purchases p USING (category_id)
GROUP BY c.category_name
ORDER BY total_spend DESC NULLS LAST, c.category_name
