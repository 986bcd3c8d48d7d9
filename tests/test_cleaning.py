"""Cell-level cleaning rules on hand-made values (all values invented)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardspend.operators import clean


def one_column(spark, name, values):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_dates_accept_padded_and_unpadded_day_first(spark):
    df = clean.calendar_parts(clean.parse_dates(one_column(spark, "purchase_date", ["05/03/2025", "5/3/2025"])))
    rows = df.collect()
    assert {r.purchase_date for r in rows} == {dt.date(2025, 3, 5)}
    assert {(r.quarter, r.weekday, r.day, r.month, r.year) for r in rows} == {(1, "Wednesday", 5, 3, 2025)}


def test_bad_dates_become_null_and_rows_stay(spark):
    values = ["31/02/2025", "2025-03-05", None, "", " 05/03/2025", "5/3/25", "05/03/20255"]
    rows = clean.calendar_parts(clean.parse_dates(one_column(spark, "purchase_date", values))).collect()
    assert len(rows) == len(values)
    assert all(r.purchase_date is None and r.weekday is None and r.year is None for r in rows)


def test_amounts(spark):
    values = {
        "12,50": Decimal("12.50"),
        "12.50": Decimal("12.50"),
        " 12.50 ": Decimal("12.50"),
        " 12.50\t": Decimal("12.50"),
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "-20.00": Decimal("-20.00"),
        "+5": Decimal("5.00"),
        "1.234,56": Decimal("0.00"),
        "R$ 5": Decimal("0.00"),
        "N/D": Decimal("0.00"),
        "abc": Decimal("0.00"),
        None: Decimal("0.00"),
    }
    df = spark.createDataFrame(
        [(k, k, k) for k in values], "amount_brl string, amount_usd string, fx_rate string"
    )
    out = clean.parse_amounts(df.withColumn("key", F.col("amount_brl"))).collect()
    for r in out:
        assert r.amount_brl == values[r.key]
        assert r.amount_usd == values[r.key]
    rate = clean.parse_amounts(
        spark.createDataFrame([("5,123456789", "0", "0")], "fx_rate string, amount_brl string, amount_usd string")
    ).first()
    assert rate.fx_rate == Decimal("5.123457")


def test_category_fallbacks(spark):
    values = [None, "-", " - ", "  ", "\t", "Livros ", "LIVROS", "A  B"]
    got = [r.category_name for r in clean.clean_category(one_column(spark, "category_name", values)).collect()]
    fb = "Não categorizado"
    assert got == [fb, fb, fb, fb, fb, "Livros", "LIVROS", "A  B"]


def test_merchant_fallbacks(spark):
    values = [None, "-", " - ", "  ", "A  B  ", "PARC 02/06"]
    got = [r.merchant_name for r in clean.clean_merchant(one_column(spark, "merchant_name", values)).collect()]
    fb = "Não informado"
    assert got == [fb, fb, fb, "", "A  B", "PARC 02/06"]


def test_holder_and_card(spark):
    holders = [r.holder_name for r in clean.clean_holder(one_column(spark, "holder_name", [None, "-", "  ", " Ana "])).collect()]
    assert holders == ["Desconhecido", "-", "", "Ana"]
    cards = [r.card_last4 for r in clean.clean_card(one_column(spark, "card_last4", [" 0042 ", None, "  "])).collect()]
    assert cards == ["0042", None, ""]


def test_installments(spark):
    cases = {
        "Única": (1, 1),
        " UNICA ": (1, 1),
        "unica": (1, 1),
        "  ": (1, 1),
        "2/6": (2, 6),
        " 3 / 10 ": (3, 10),
        "0/0": (0, 0),
        "5/3": (5, 3),
        "-1/+2": (-1, 2),
        None: (None, None),
        "3": (None, None),
        "x/3": (None, None),
        "1/": (None, None),
        "1/2/3": (None, None),
        "99999999999/2": (None, None),
    }
    df = one_column(spark, "installment_text", list(cases))
    for r in clean.split_installments(df).collect():
        assert (r.installment_number, r.installment_count) == cases[r.installment_text], r.installment_text


def test_installment_text_is_matched_once_for_each_number(spark):
    df = one_column(spark, "installment_text", ["2/6"])
    plan = clean.split_installments(df)._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("RLIKE") <= 2


def test_clean_statement_lines_keeps_every_line(spark):
    rows = [
        ("f.csv", 1, "05/03/2025", "A", "0042", "Livros", "LOJA", "Única", "0", "0", "10.00"),
        ("f.csv", 2, "05/03/2025", "A", "0042", "Livros", "LOJA", "Única", "0", "0", "10.00"),
        ("f.csv", 3, None, None, None, None, None, None, None, None, None),
    ]
    schema = (
        "source_file string, line_no int, purchase_date string, holder_name string, card_last4 string, "
        "category_name string, merchant_name string, installment_text string, amount_usd string, "
        "fx_rate string, amount_brl string"
    )
    out = clean.clean_statement_lines(spark.createDataFrame(rows, schema)).orderBy("line_no").collect()
    assert len(out) == 3
    last = out[2]
    assert last.amount_brl == Decimal("0.00") and last.category_name == "Não categorizado"
    assert last.merchant_name == "Não informado" and last.holder_name == "Desconhecido"
    assert last.installment_number is None and last.card_last4 is None
