-- The warehouse derived in plain SQL (DuckDB dialect) straight from the landed
-- tables statement_files and statement_lines. It takes the already split
-- fields of each line rather than re-reading raw_line, numbers keys with a
-- global row_number(), and serves as an independent statement of what the
-- Spark jobs compute. Each query file continues this WITH list.
WITH RECURSIVE
ws AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(133) || chr(160) || chr(5760)
        || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
        || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239)
        || chr(8287) || chr(12288) AS w
),
line_counts AS (
    SELECT source_file, count(DISTINCT line_no) AS n FROM statement_lines GROUP BY source_file
),
file_headers AS (
    SELECT f.*,
        coalesce(c.n, 0)::BIGINT AS lines,
        regexp_extract(f.source_file, '([^/]*)$', 1) AS fname,
        string_split(CASE WHEN starts_with(f.header_text, chr(65279)) THEN substr(f.header_text, 2)
                          ELSE f.header_text END, ';') AS names
    FROM statement_files f LEFT JOIN line_counts c USING (source_file)
),
classified AS (
    SELECT *,
        CASE
            WHEN NOT (starts_with(fname, 'Fatura_') AND ends_with(fname, '.csv')) THEN 'skipped_name'
            WHEN len(list_distinct(names)) <> len(names)
                 OR len(list_filter(names, lambda x: x NOT IN ('Data de Compra', 'Nome no Cartão', 'Final do Cartão',
                        'Categoria', 'Descrição', 'Parcela', 'Valor (em US$)', 'Cotação (em R$)', 'Valor (em R$)'))) > 0
                THEN 'bad_header'
            WHEN lines = 0 THEN 'empty'
            ELSE 'ok'
        END AS status
    FROM file_headers
),
loadable AS (
    SELECT * FROM classified WHERE status IN ('ok', 'empty')
),
delivered AS (
    SELECT DISTINCT l.source_file, l.line_no, l.purchase_date, l.holder_name, l.card_last4, l.category_name,
        l.merchant_name, l.installment_text, l.amount_usd, l.fx_rate, l.amount_brl,
        f.account_id, f.closing_date, f.received_at
    FROM statement_lines l JOIN loadable f USING (source_file)
),
kept AS (
    SELECT source_file, line_no,
        nullif(purchase_date, '') AS purchase_date, nullif(holder_name, '') AS holder_name,
        nullif(card_last4, '') AS card_last4, nullif(category_name, '') AS category_name,
        nullif(merchant_name, '') AS merchant_name, nullif(installment_text, '') AS installment_text,
        nullif(amount_usd, '') AS amount_usd, nullif(fx_rate, '') AS fx_rate,
        nullif(amount_brl, '') AS amount_brl,
        account_id, closing_date, received_at
    FROM delivered
),
stripped AS (
    SELECT k.*,
        trim(k.purchase_date, (SELECT w FROM ws)) AS s_date,
        trim(k.holder_name, (SELECT w FROM ws)) AS s_holder,
        trim(k.card_last4, (SELECT w FROM ws)) AS s_card,
        trim(k.category_name, (SELECT w FROM ws)) AS s_category,
        trim(k.merchant_name, (SELECT w FROM ws)) AS s_merchant,
        trim(k.installment_text, (SELECT w FROM ws)) AS s_inst,
        replace(trim(k.amount_brl, (SELECT w FROM ws)), ',', '.') AS s_brl,
        replace(trim(k.amount_usd, (SELECT w FROM ws)), ',', '.') AS s_usd,
        replace(trim(k.fx_rate, (SELECT w FROM ws)), ',', '.') AS s_fx,
        string_split(trim(k.installment_text, (SELECT w FROM ws)), '/') AS inst_sides
    FROM kept k
),
typed AS (
    SELECT s.*,
        CASE WHEN regexp_matches(s.purchase_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
             THEN try_strptime(s.purchase_date, '%d/%m/%Y')::DATE END AS d,
        coalesce(CASE WHEN regexp_matches(s.s_brl, '^[+-]?[0-9]+(\.[0-9]+)?$')
                      THEN TRY_CAST(s.s_brl AS DECIMAL(18,2)) END, 0)::DECIMAL(18,2) AS brl,
        coalesce(CASE WHEN regexp_matches(s.s_usd, '^[+-]?[0-9]+(\.[0-9]+)?$')
                      THEN TRY_CAST(s.s_usd AS DECIMAL(18,2)) END, 0)::DECIMAL(18,2) AS usd,
        coalesce(CASE WHEN regexp_matches(s.s_fx, '^[+-]?[0-9]+(\.[0-9]+)?$')
                      THEN TRY_CAST(s.s_fx AS DECIMAL(18,6)) END, 0)::DECIMAL(18,6) AS fx,
        (len(s.inst_sides) = 2
            AND regexp_matches(trim(s.inst_sides[1], (SELECT w FROM ws)), '^[+-]?[0-9]+$')
            AND regexp_matches(trim(s.inst_sides[2], (SELECT w FROM ws)), '^[+-]?[0-9]+$')
            AND TRY_CAST(trim(s.inst_sides[1], (SELECT w FROM ws)) AS INTEGER) IS NOT NULL
            AND TRY_CAST(trim(s.inst_sides[2], (SELECT w FROM ws)) AS INTEGER) IS NOT NULL) AS inst_ok,
        lower(s.s_inst) IN ('única', 'unica', '') AS inst_single
    FROM stripped s
),
clean AS (
    SELECT
        source_file,
        line_no,
        d AS purchase_date,
        day(d)::INTEGER AS day,
        month(d)::INTEGER AS month,
        quarter(d)::INTEGER AS quarter,
        year(d)::INTEGER AS year,
        dayname(d) AS weekday,
        coalesce(s_holder, 'Desconhecido') AS holder_name,
        s_card AS card_last4,
        CASE WHEN s_category IS NULL OR s_category IN ('-', '') THEN 'Não categorizado' ELSE s_category END
            AS category_name,
        CASE WHEN s_merchant IS NULL OR s_merchant = '-' THEN 'Não informado' ELSE s_merchant END AS merchant_name,
        brl AS amount_brl,
        usd AS amount_usd,
        fx AS fx_rate,
        installment_text,
        CASE WHEN installment_text IS NULL THEN NULL WHEN inst_single THEN 1
             WHEN inst_ok THEN TRY_CAST(trim(inst_sides[1], (SELECT w FROM ws)) AS INTEGER) END AS installment_number,
        CASE WHEN installment_text IS NULL THEN NULL WHEN inst_single THEN 1
             WHEN inst_ok THEN TRY_CAST(trim(inst_sides[2], (SELECT w FROM ws)) AS INTEGER) END AS installment_count,
        account_id,
        closing_date,
        received_at
    FROM typed
),
dim_date AS (
    SELECT row_number() OVER (ORDER BY purchase_date ASC NULLS LAST)::BIGINT AS date_id,
        purchase_date,
        day(purchase_date)::INTEGER AS day,
        month(purchase_date)::INTEGER AS month,
        quarter(purchase_date)::INTEGER AS quarter,
        year(purchase_date)::INTEGER AS year,
        dayname(purchase_date) AS weekday
    FROM (SELECT DISTINCT purchase_date FROM clean)
),
dim_holder AS (
    SELECT row_number() OVER (ORDER BY holder_name ASC NULLS LAST, card_last4 ASC NULLS LAST)::BIGINT AS holder_id,
        holder_name, card_last4
    FROM (SELECT DISTINCT holder_name, card_last4 FROM clean)
),
dim_category AS (
    SELECT row_number() OVER (ORDER BY category_name)::BIGINT AS category_id, category_name
    FROM (SELECT DISTINCT category_name FROM clean)
),
dim_merchant AS (
    SELECT row_number() OVER (ORDER BY merchant_name)::BIGINT AS merchant_id, merchant_name
    FROM (SELECT DISTINCT merchant_name FROM clean)
),
keyed AS (
    SELECT c.*,
        row_number() OVER (ORDER BY c.source_file, c.line_no)::BIGINT AS transaction_id,
        dd.date_id, dh.holder_id, dc.category_id, dm.merchant_id
    FROM clean c
    LEFT JOIN dim_date dd ON c.purchase_date IS NOT DISTINCT FROM dd.purchase_date
    LEFT JOIN dim_holder dh ON c.holder_name IS NOT DISTINCT FROM dh.holder_name
                           AND c.card_last4 IS NOT DISTINCT FROM dh.card_last4
    LEFT JOIN dim_category dc ON c.category_name IS NOT DISTINCT FROM dc.category_name
    LEFT JOIN dim_merchant dm ON c.merchant_name IS NOT DISTINCT FROM dm.merchant_name
),
fact_transaction AS (
    SELECT transaction_id, date_id, holder_id, category_id, merchant_id, amount_brl, amount_usd, fx_rate,
        installment_text, installment_number, installment_count
    FROM keyed
),
purchases AS (
    SELECT f.*, d.purchase_date, d.year, d.month, d.quarter, d.weekday, h.holder_name, h.card_last4,
        c.category_name, m.merchant_name
    FROM fact_transaction f
    JOIN dim_date d USING (date_id)
    JOIN dim_holder h USING (holder_id)
    JOIN dim_category c USING (category_id)
    JOIN dim_merchant m USING (merchant_id)
    WHERE f.amount_brl > 0
),
wide AS (
    SELECT f.*, d.purchase_date, d.year, d.month, d.quarter, d.weekday, h.holder_name, h.card_last4,
        c.category_name, m.merchant_name
    FROM fact_transaction f
    JOIN dim_date d USING (date_id)
    JOIN dim_holder h USING (holder_id)
    JOIN dim_category c USING (category_id)
    JOIN dim_merchant m USING (merchant_id)
)
