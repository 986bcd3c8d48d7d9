SELECT nullif(count(*) FILTER (WHERE amount_brl > 0), 0)::BIGINT AS purchase_count FROM fact_transaction
