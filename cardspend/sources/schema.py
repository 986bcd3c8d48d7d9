"""Statement layouts and table schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine statement headers as the card issuer writes them, in the usual
# file order, each with the English column name used from extraction on.
HEADER_TO_FIELD = (
    ("Data de Compra", "purchase_date"),
    ("Nome no Cartão", "holder_name"),
    ("Final do Cartão", "card_last4"),
    ("Categoria", "category_name"),
    ("Descrição", "merchant_name"),
    ("Parcela", "installment_text"),
    ("Valor (em US$)", "amount_usd"),
    ("Cotação (em R$)", "fx_rate"),
    ("Valor (em R$)", "amount_brl"),
)
KNOWN_HEADERS = tuple(h for h, _ in HEADER_TO_FIELD)
RAW_FIELDS = tuple(f for _, f in HEADER_TO_FIELD)

# Statement files are named Fatura_<closing date>.csv; other names in the
# landing folder (exports, upper-case extensions) are not statements.
STATEMENT_NAME_PREFIX = "Fatura_"
STATEMENT_NAME_SUFFIX = ".csv"
BYTE_ORDER_MARK = "\ufeff"
FIELD_SEPARATOR = ";"

LOADABLE_STATUSES = ("ok", "empty")

RAW_LINE_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(f, T.StringType()) for f in RAW_FIELDS]
)

CLEAN_COLUMNS = (
    "source_file",
    "line_no",
    "purchase_date",
    "day",
    "month",
    "quarter",
    "year",
    "weekday",
    "holder_name",
    "card_last4",
    "category_name",
    "merchant_name",
    "amount_brl",
    "amount_usd",
    "fx_rate",
    "installment_text",
    "installment_number",
    "installment_count",
)

STAR_TABLES = ("dim_date", "dim_holder", "dim_category", "dim_merchant", "fact_transaction")
