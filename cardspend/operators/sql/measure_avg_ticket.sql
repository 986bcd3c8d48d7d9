SELECT (sum(amount_brl) FILTER (WHERE amount_brl > 0))::DOUBLE
    / nullif(count(*) FILTER (WHERE amount_brl > 0), 0)::DOUBLE AS avg_ticket
FROM fact_transaction
