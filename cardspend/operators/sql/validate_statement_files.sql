SELECT source_file, account_id, status, lines,
    CASE WHEN status IN ('ok', 'empty') THEN
        list_filter(['Data de Compra', 'Nome no Cartão', 'Final do Cartão', 'Categoria', 'Descrição', 'Parcela',
                     'Valor (em US$)', 'Cotação (em R$)', 'Valor (em R$)'], lambda x: NOT list_contains(names, x))
    END AS missing_columns
FROM classified
