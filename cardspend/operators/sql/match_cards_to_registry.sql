, matches AS (
    SELECT c.source_file, c.line_no, c.purchase_date, r.card_id, r.cancelled_on
    FROM clean c LEFT JOIN cards r ON r.account_id = c.account_id AND r.card_last4 = c.card_last4
)
SELECT source_file, line_no,
    coalesce(min(card_id) FILTER (WHERE NOT coalesce(cancelled_on < purchase_date, false)), min(card_id))::BIGINT
        AS card_id,
    CASE WHEN count(card_id) = 0 THEN 'unknown'
         WHEN max(purchase_date) IS NOT NULL AND bool_and(coalesce(cancelled_on < purchase_date, false))
              THEN 'cancelled'
         ELSE 'ok' END AS status
FROM matches
GROUP BY source_file, line_no
