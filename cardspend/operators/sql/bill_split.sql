, winners AS (
    SELECT account_id, closing_date, source_file,
        row_number() OVER (PARTITION BY account_id, closing_date ORDER BY received_at DESC, source_file DESC) AS r
    FROM loadable
), latest AS (
    SELECT c.* FROM clean c JOIN winners w ON w.source_file = c.source_file AND w.r = 1
), owned AS (
    SELECT c.account_id, c.closing_date, c.source_file, c.line_no, c.amount_brl,
        coalesce(min(r.card_id) FILTER (NOT coalesce(r.cancelled_on < c.purchase_date, false)), min(r.card_id)) AS card_id
    FROM latest c LEFT JOIN cards r ON r.account_id = c.account_id AND r.card_last4 = c.card_last4
    GROUP BY ALL
)
SELECT o.account_id, o.closing_date, trim(h.holder_name, (SELECT w FROM ws)) AS holder_name,
    count(DISTINCT o.card_id)::BIGINT AS cards,
    coalesce(sum(o.amount_brl) FILTER (o.amount_brl > 0), 0)::DECIMAL(18,2) AS purchases_total,
    coalesce(sum(o.amount_brl) FILTER (o.amount_brl < 0), 0)::DECIMAL(18,2) AS credits_total,
    sum(o.amount_brl)::DECIMAL(18,2) AS balance
FROM owned o LEFT JOIN cards h USING (card_id)
GROUP BY ALL
