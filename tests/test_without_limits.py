"""Results that must not depend on length, date, depth or order of arrival.
All accounts, names and amounts are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cardspend.operators.components import connected_components
from cardspend.operators.statements import out_of_order_files
from cardspend.plans.load import run_pipeline
from cardspend.sources.landing import split_csv_fields
from cardspend.streaming import statements as st

HEADER = "Data de Compra;Nome no Cartão;Final do Cartão;Categoria;Descrição;Parcela;Valor (em US$);Cotação (em R$);Valor (em R$)"


def test_shuffled_chain_is_one_component(spark):
    order = list(range(5000))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(9000, 9001), (9100, 9100)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == dict.fromkeys(range(5000), 0) | {9000: 9000, 9001: 9000, 9100: 9100}


def test_any_closing_date_can_be_overtaken(spark):
    days = [dt.date(1969, 3, 1), dt.date(2024, 3, 1), dt.date(9999, 12, 31)]
    rows = [(f"f{i}", 1, day, dt.datetime(2025, 1, 9 - i)) for i, day in enumerate(days)]
    files = spark.createDataFrame(rows, "source_file string, account_id long, closing_date date, received_at timestamp_ntz")
    found = {r.source_file: r.overtaken for r in out_of_order_files(files).collect()}
    assert found == {"f0": 2, "f1": 1}


def test_long_quoted_field(spark):
    text = 'a;""b' * 20_000
    row = spark.createDataFrame([(f'1;"{text}";;2',)], "raw string").select(split_csv_fields("raw")).first()[0]
    assert row == ["1", text.replace('""', '"'), None, "2"]


def test_csv_files_become_a_warehouse(spark, tmp_path):
    (tmp_path / "in" / "conta_7").mkdir(parents=True)
    lines = ['01/05/2024;ANA;0001;Lazer;"LOJA; UM";Única;0;0;1.50', "02/05/2024;ANA;0001;-;PAGAMENTO;Única;0;0;-4.00"]
    (tmp_path / "in" / "conta_7" / "Fatura_2024-05-10.csv").write_text("\n".join([HEADER, *lines]))
    star = run_pipeline(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert [float(r[0]) for r in star.fact_transaction.orderBy("transaction_id").select("amount_brl").collect()] == [1.5, -4.0]
    assert {r[0] for r in star.dim_merchant.select("merchant_name").collect()} == {"LOJA; UM", "PAGAMENTO"}


def test_files_may_land_in_any_order(spark, tmp_path):
    def feed(month):
        raw = f"05/{month:02d}/2024;ANA;0001;Lazer;LOJA;Única;0;0;10.00"
        return [(f"conta_1/Fatura_2024-{month:02d}-10.csv", 1, *raw.split(";"), raw, 1, dt.date(2024, month, 10), dt.datetime(2024, month, 12), HEADER)]

    for month in (9, 1, 9, 5):
        spark.createDataFrame(feed(month), st.LANDED_SCHEMA).write.mode("append").parquet(f"{tmp_path}/landing")
        st.start_ingest(st.read_landed(spark, f"{tmp_path}/landing"), f"{tmp_path}/lines", f"{tmp_path}/ingest").awaitTermination()
        st.start_statement_totals(st.read_ingested(spark, f"{tmp_path}/lines"), f"{tmp_path}/totals", f"{tmp_path}/state").awaitTermination()
    assert sorted(r[0] for r in spark.read.parquet(f"{tmp_path}/lines").select(F.month("closing_date")).collect()) == [1, 5, 9]
    assert st.read_statement_totals(spark, f"{tmp_path}/totals").where("lines = 1").count() == 3
