SELECT sum(amount_brl) FILTER (WHERE amount_brl < 0)::DECIMAL(18,2) AS refund_total FROM fact_transaction
