, tokens AS (
    SELECT DISTINCT l.source_file, l.line_no, f.names,
        regexp_extract_all(l.raw_line || ';', '("(?:[^"]|"")*"|[^;]*);', 1) AS parts
    FROM statement_lines l JOIN loadable f USING (source_file)
), read_fields AS (
    SELECT source_file, line_no, names,
        list_transform(parts, lambda t: nullif(CASE WHEN length(t) >= 2 AND starts_with(t, '"') AND ends_with(t, '"')
            THEN replace(substr(t, 2, length(t) - 2), '""', '"') ELSE t END, '')) AS v
    FROM tokens WHERE len(parts) = len(names)
)
SELECT source_file, line_no,
    v[list_position(names, 'Data de Compra')] AS purchase_date,
    v[list_position(names, 'Nome no Cartão')] AS holder_name,
    v[list_position(names, 'Final do Cartão')] AS card_last4,
    v[list_position(names, 'Categoria')] AS category_name,
    v[list_position(names, 'Descrição')] AS merchant_name,
    v[list_position(names, 'Parcela')] AS installment_text,
    v[list_position(names, 'Valor (em US$)')] AS amount_usd,
    v[list_position(names, 'Cotação (em R$)')] AS fx_rate,
    v[list_position(names, 'Valor (em R$)')] AS amount_brl
FROM read_fields
