SELECT holder_name, year,
    sum(amount_brl) FILTER (WHERE amount_brl > 0)::DECIMAL(18,2) AS total_spend,
    nullif(count(*) FILTER (WHERE amount_brl > 0), 0)::BIGINT AS purchase_count,
    (sum(amount_brl) FILTER (WHERE amount_brl > 0))::DOUBLE
        / nullif(count(*) FILTER (WHERE amount_brl > 0), 0)::DOUBLE AS avg_ticket,
    sum(amount_brl) FILTER (WHERE amount_brl < 0)::DECIMAL(18,2) AS refund_total
FROM wide
WHERE year IN (2024, 2025)
GROUP BY holder_name, year
