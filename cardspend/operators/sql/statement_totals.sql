SELECT f.source_file, f.account_id, f.closing_date, count(c.line_no)::BIGINT AS lines,
    sum(c.amount_brl) FILTER (WHERE c.amount_brl > 0)::DECIMAL(18,2) AS purchases_total,
    sum(c.amount_brl) FILTER (WHERE c.amount_brl < 0)::DECIMAL(18,2) AS credits_total,
    sum(c.amount_brl)::DECIMAL(18,2) AS balance
FROM loadable f LEFT JOIN clean c USING (source_file)
GROUP BY f.source_file, f.account_id, f.closing_date
