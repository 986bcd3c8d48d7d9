"""Edge cases built from small made-up statements (holders, merchants and
cards are invented)."""

import datetime as dt
from decimal import Decimal

from cardspend.functions import measures as M
from cardspend.operators import reports
from cardspend.plans.load import prepare_load
from cardspend.sources.landing import Landing, kept_lines, missing_as_null, parse_raw_lines

HEADER = "Data de Compra;Nome no Cartão;Final do Cartão;Categoria;Descrição;Parcela;Valor (em US$);Cotação (em R$);Valor (em R$)"
FIELDS = ["purchase_date", "holder_name", "card_last4", "category_name", "merchant_name", "installment_text",
          "amount_usd", "fx_rate", "amount_brl"]


def landing(spark, lines, header=HEADER, name="conta_1/Fatura_2025-01-10.csv"):
    """A one-file landing; every line is kept as delivered, its fields
    split by the file's header when the count matches and padded otherwise,
    so lines with a wrong field count reach the load."""
    files = spark.createDataFrame(
        [(name, 1, dt.date(2025, 1, 10), dt.datetime(2025, 1, 12), header)],
        "source_file string, account_id bigint, closing_date date, received_at timestamp_ntz, header_text string",
    )
    df = spark.createDataFrame([(name, i, raw) for i, raw in enumerate(lines, 1)], "source_file string, line_no int, raw_line string")
    split = parse_raw_lines(df.join(files.select("source_file", "header_text"), "source_file"), "header_text")
    good = {r.line_no for r in split.select("line_no").collect()}
    padded = [
        (name, i, *(raw.split(";") + [None] * 9)[:9], raw) for i, raw in enumerate(lines, 1) if i not in good
    ]
    schema = "source_file string, line_no int, " + ", ".join(f"{f} string" for f in FIELDS) + ", raw_line string"
    rows = split.select("source_file", "line_no", *FIELDS, "raw_line")
    if padded:
        rows = rows.unionByName(spark.createDataFrame(padded, schema))
    return Landing(files=files, lines=rows)


def test_doubled_quotes_and_semicolons_in_descriptors(spark):
    land = landing(spark, ['05/01/2025;ANA;0001;Lazer;"BAR ""O PONTO""; CENTRO";Única;0;0;10,00'])
    got = kept_lines(land).first()
    assert got.merchant_name == 'BAR "O PONTO"; CENTRO' and got.amount_brl == "10,00"


def test_tie_for_tenth_place_breaks_by_name(spark):
    lines = [f"05/01/2025;ANA;0001;Lazer;LOJA {chr(65 + i)};Única;0;0;{100 - i}.00" for i in range(9)]
    lines += ["05/01/2025;ANA;0001;Lazer;LOJA Z;Única;0;0;50.00", "05/01/2025;ANA;0001;Lazer;LOJA Y;Única;0;0;50.00"]
    star = prepare_load(landing(spark, lines)).star
    top = [r.merchant_name for r in reports.top_merchants(star).collect()]
    assert len(top) == 10 and top[-1] == "LOJA Y"


def test_no_credits_and_no_purchases(spark):
    only_purchases = prepare_load(landing(spark, ["05/01/2025;ANA;0001;Lazer;LOJA;Única;0;0;10.00"])).star
    kpi = reports.overall_kpis(only_purchases).first()
    assert kpi.refunds == 0 and kpi.refund_total is None
    assert reports.refunds_by_holder_category(only_purchases).count() == 0
    only_credits = prepare_load(landing(spark, ["05/01/2025;ANA;0001;Lazer;PAGAMENTO;Única;0;0;-10.00"])).star
    m = only_credits.fact_transaction.agg(
        M.total_spend().alias("t"), M.purchase_count().alias("n"), M.avg_ticket().alias("a"), M.refund_total().alias("r")
    ).first()
    assert (m.t, m.n, m.a, m.r) == (None, None, None, Decimal("-10.00"))
    assert reports.monthly_spend(only_credits).count() == 0


def test_lines_with_a_wrong_field_count_are_rejected(spark):
    land = landing(spark, ["05/01/2025;ANA;0001;Lazer;LOJA;Única;0;0;10.00", "05/01/2025;ANA;0001;Lazer;LOJA;0;10.00"])
    assert [r.line_no for r in kept_lines(land).collect()] == [1]


def test_bad_lines_can_fail_the_load_and_na_values_are_opt_in(spark):
    import pytest

    lines = ["05/01/2025;NA;0001;Lazer;LOJA;Única;0;0;10.00", "05/01/2025;ANA;0001;Lazer;LOJA;0;10.00"]
    land = landing(spark, lines)
    with pytest.raises(ValueError):
        kept_lines(land, on_bad_lines="fail")
    assert kept_lines(land).first().holder_name == "NA"
    assert missing_as_null(kept_lines(land), na_values=("NA",)).first().holder_name is None
