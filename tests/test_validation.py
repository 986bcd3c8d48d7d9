"""File validation on hand-made delivered files (names and headers below
are made up for the test)."""

import datetime as dt

from cardspend.sources.landing import validate_statement_files

FULL = "Data de Compra;Nome no Cartão;Final do Cartão;Categoria;Descrição;Parcela;Valor (em US$);Cotação (em R$);Valor (em R$)"


def test_statuses_and_missing_columns(spark):
    files = [
        ("conta_1/Fatura_2025-01-10.csv", FULL),
        ("conta_1/Fatura_2025-02-10.CSV", FULL),
        ("conta_1/extrato_2025-02.csv", FULL),
        ("conta_1/Fatura_2025-03-10.csv", "\ufeff" + FULL),  # header led by a byte-order mark
        ("conta_1/Fatura_2025-04-10.csv", "Data de Compra;Nome no Cartão;Final do Cartão;Categoria;Descrição;Parcela;Valor (em R$)"),
        ("conta_1/Fatura_2025-05-10.csv", FULL + ";Parcela"),
        ("conta_1/Fatura_2025-06-10.csv", FULL.replace("Categoria", "Category")),
        ("conta_1/Fatura_2025-07-10.csv", FULL),
        ("conta_1/Fatura_2025-08-10.csv", "Data de Compra ;Nome no Cartão"),
    ]
    fdf = spark.createDataFrame(
        [(f, 1, dt.date(2025, 1, 10), dt.datetime(2025, 1, 12), h) for f, h in files],
        "source_file string, account_id bigint, closing_date date, received_at timestamp_ntz, header_text string",
    )
    with_lines = {"conta_1/Fatura_2025-01-10.csv": [1, 2, 2, 3], "conta_1/Fatura_2025-03-10.csv": [1],
                  "conta_1/Fatura_2025-04-10.csv": [1, 2], "conta_1/Fatura_2025-02-10.CSV": [1]}
    ldf = spark.createDataFrame(
        [(f, n, "x") for f, ns in with_lines.items() for n in ns], "source_file string, line_no int, raw_line string"
    )
    got = {r.source_file: (r.status, r.lines, r.missing_columns) for r in validate_statement_files(fdf, ldf).collect()}
    assert got == {
        "conta_1/Fatura_2025-01-10.csv": ("ok", 3, []),
        "conta_1/Fatura_2025-02-10.CSV": ("skipped_name", 1, None),
        "conta_1/extrato_2025-02.csv": ("skipped_name", 0, None),
        "conta_1/Fatura_2025-03-10.csv": ("ok", 1, []),
        "conta_1/Fatura_2025-04-10.csv": ("ok", 2, ["Valor (em US$)", "Cotação (em R$)"]),
        "conta_1/Fatura_2025-05-10.csv": ("bad_header", 0, None),
        "conta_1/Fatura_2025-06-10.csv": ("bad_header", 0, None),
        "conta_1/Fatura_2025-07-10.csv": ("empty", 0, []),
        "conta_1/Fatura_2025-08-10.csv": ("bad_header", 0, None),
    }
