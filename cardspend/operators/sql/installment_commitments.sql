, latest AS (
    SELECT account_id, closing_date, source_file,
        row_number() OVER (PARTITION BY account_id ORDER BY closing_date DESC, received_at DESC, source_file DESC) AS r
    FROM loadable
), open_lines AS (
    SELECT c.source_file, c.installment_count - c.installment_number AS left_n, c.amount_brl
    FROM clean c
    WHERE c.amount_brl > 0 AND c.installment_number >= 1 AND c.installment_number < c.installment_count
)
SELECT l.account_id, l.closing_date,
    count(o.left_n)::BIGINT AS open_purchases,
    coalesce(sum(o.left_n), 0)::BIGINT AS remaining_installments,
    coalesce(sum(o.left_n * o.amount_brl), 0)::DECIMAL(18,2) AS committed_amount
FROM latest l LEFT JOIN open_lines o ON o.source_file = l.source_file
WHERE l.r = 1
GROUP BY l.account_id, l.closing_date
