SELECT 'overall_kpis' AS report, count(*)::BIGINT AS row_count, sum(net_total)::DECIMAL(18,2) AS total FROM (
SELECT count(*)::BIGINT AS transactions,
    sum(amount_brl)::DECIMAL(18,2) AS net_total,
    ((sign(sum(amount_brl)) * ((2 * abs(sum(amount_brl) * 100)::HUGEINT + count(*)) // (2 * count(*))))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS avg_amount,
    max(amount_brl)::DECIMAL(18,2) AS max_amount,
    min(amount_brl)::DECIMAL(18,2) AS min_amount,
    count(DISTINCT holder_id)::BIGINT AS cards,
    count(DISTINCT category_id)::BIGINT AS categories,
    count(*) FILTER (WHERE amount_brl < 0)::BIGINT AS refunds,
    sum(amount_brl) FILTER (WHERE amount_brl < 0)::DECIMAL(18,2) AS refund_total
FROM fact_transaction
)
UNION ALL SELECT 'spend_by_card' AS report, count(*)::BIGINT AS row_count, sum(total)::DECIMAL(18,2) AS total FROM (
SELECT holder_name, card_last4, count(*)::BIGINT AS purchases, sum(amount_brl)::DECIMAL(18,2) AS total,
    ((sign(sum(amount_brl)) * ((2 * abs(sum(amount_brl) * 100)::HUGEINT + count(*)) // (2 * count(*))))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS avg_ticket
FROM purchases
GROUP BY holder_name, card_last4
ORDER BY total DESC, holder_name, card_last4 NULLS LAST
)
UNION ALL SELECT 'spend_by_holder_month' AS report, count(*)::BIGINT AS row_count, sum(total)::DECIMAL(18,2) AS total FROM (
SELECT holder_name, year, month, count(*)::BIGINT AS purchases, sum(amount_brl)::DECIMAL(18,2) AS total
FROM purchases
GROUP BY holder_name, year, month
ORDER BY holder_name, year NULLS LAST, month NULLS LAST
)
UNION ALL SELECT 'top_categories' AS report, count(*)::BIGINT AS row_count, sum(total)::DECIMAL(18,2) AS total FROM (
WITH per_category AS (
    SELECT category_name, count(*) AS n, sum(amount_brl) AS s FROM purchases GROUP BY category_name
)
SELECT category_name, n::BIGINT AS purchases, s::DECIMAL(18,2) AS total, ((sign(s) * ((2 * abs(s * 100)::HUGEINT + n) // (2 * n)))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS avg_ticket,
    ((sign((s * 100 * 100)::HUGEINT) * sign(((SELECT sum(s) FROM per_category) * 100)::HUGEINT) * ((2 * abs((s * 100 * 100)::HUGEINT) * 100 + abs(((SELECT sum(s) FROM per_category) * 100)::HUGEINT)) // (2 * abs(((SELECT sum(s) FROM per_category) * 100)::HUGEINT))))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS pct_total
FROM per_category
ORDER BY total DESC, category_name
LIMIT 10
)
UNION ALL SELECT 'monthly_spend' AS report, count(*)::BIGINT AS row_count, sum(total)::DECIMAL(18,2) AS total FROM (
SELECT year, month, count(*)::BIGINT AS purchases, sum(amount_brl)::DECIMAL(18,2) AS total,
    ((sign(sum(amount_brl)) * ((2 * abs(sum(amount_brl) * 100)::HUGEINT + count(*)) // (2 * count(*))))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS avg_ticket
FROM purchases
GROUP BY year, month
ORDER BY year NULLS LAST, month NULLS LAST
)
UNION ALL SELECT 'holder_comparison' AS report, count(*)::BIGINT AS row_count, sum(total)::DECIMAL(18,2) AS total FROM (
SELECT holder_name, count(*)::BIGINT AS purchases, sum(amount_brl)::DECIMAL(18,2) AS total,
    ((sign(sum(amount_brl)) * ((2 * abs(sum(amount_brl) * 100)::HUGEINT + count(*)) // (2 * count(*))))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS avg_ticket,
    max(amount_brl)::DECIMAL(18,2) AS max_purchase, min(amount_brl)::DECIMAL(18,2) AS min_purchase
FROM purchases
GROUP BY holder_name
ORDER BY total DESC, holder_name
)
UNION ALL SELECT 'top_merchants' AS report, count(*)::BIGINT AS row_count, sum(total)::DECIMAL(18,2) AS total FROM (
SELECT merchant_name, count(*)::BIGINT AS visits, sum(amount_brl)::DECIMAL(18,2) AS total,
    ((sign(sum(amount_brl)) * ((2 * abs(sum(amount_brl) * 100)::HUGEINT + count(*)) // (2 * count(*))))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS avg_ticket
FROM purchases
GROUP BY merchant_name
ORDER BY total DESC, merchant_name
LIMIT 10
)
UNION ALL SELECT 'installment_mix' AS report, count(*)::BIGINT AS row_count, sum(total)::DECIMAL(18,2) AS total FROM (
SELECT CASE WHEN installment_count = 1 THEN 'À Vista'
            WHEN installment_count BETWEEN 2 AND 6 THEN 'Parcelado (2–6x)'
            ELSE 'Parcelado (7x+)' END AS payment_type,
    count(*)::BIGINT AS purchases, sum(amount_brl)::DECIMAL(18,2) AS total,
    ((sign(sum(amount_brl)) * ((2 * abs(sum(amount_brl) * 100)::HUGEINT + count(*)) // (2 * count(*))))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS avg_ticket
FROM purchases
GROUP BY 1
ORDER BY total DESC
)
UNION ALL SELECT 'spend_by_weekday' AS report, count(*)::BIGINT AS row_count, sum(total)::DECIMAL(18,2) AS total FROM (
SELECT weekday, count(*)::BIGINT AS purchases, sum(amount_brl)::DECIMAL(18,2) AS total,
    ((sign(sum(amount_brl)) * ((2 * abs(sum(amount_brl) * 100)::HUGEINT + count(*)) // (2 * count(*))))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS avg_ticket
FROM purchases
GROUP BY weekday
ORDER BY total DESC
)
UNION ALL SELECT 'refunds_by_holder_category' AS report, count(*)::BIGINT AS row_count, sum(refund_total)::DECIMAL(18,2) AS total FROM (
SELECT holder_name, category_name, count(*)::BIGINT AS refunds, sum(amount_brl)::DECIMAL(18,2) AS refund_total
FROM wide
WHERE amount_brl < 0
GROUP BY holder_name, category_name
ORDER BY refund_total, holder_name, category_name
)
UNION ALL SELECT 'foreign_transactions' AS report, count(*)::BIGINT AS row_count, sum(amount_brl)::DECIMAL(18,2) AS total FROM (
SELECT holder_name, merchant_name, purchase_date, amount_usd, round(fx_rate, 4)::DECIMAL(18,4) AS fx_rate, amount_brl
FROM wide
WHERE amount_usd > 0
ORDER BY amount_brl DESC
)
UNION ALL SELECT 'quarterly_spend' AS report, count(*)::BIGINT AS row_count, sum(total)::DECIMAL(18,2) AS total FROM (
SELECT year, quarter, count(*)::BIGINT AS purchases, sum(amount_brl)::DECIMAL(18,2) AS total
FROM purchases
GROUP BY year, quarter
ORDER BY year NULLS LAST, quarter NULLS LAST
)
UNION ALL SELECT 'category_month_heatmap' AS report, count(*)::BIGINT AS row_count, sum(total)::DECIMAL(18,2) AS total FROM (
SELECT year, month, category_name, sum(amount_brl)::DECIMAL(18,2) AS total
FROM purchases
GROUP BY year, month, category_name
ORDER BY year NULLS LAST, month NULLS LAST, total DESC, category_name
)
