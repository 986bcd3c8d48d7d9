"""Streaming ingest and downstream streams on a small landed feed.
All holders, merchants, cards and amounts are made up for the test."""

import datetime as dt
import glob
import tempfile
from decimal import Decimal

from cardspend.sources.landing import rejection
from cardspend.sources.schema import BYTE_ORDER_MARK
from cardspend.streaming import statements as st

HEADER = "Data de Compra;Nome no Cartão;Final do Cartão;Categoria;Descrição;Parcela;Valor (em US$);Cotação (em R$);Valor (em R$)"


def feed_rows(file_name, account, closing, received, lines, header=HEADER):
    rows = []
    for i, raw in enumerate(lines, 1):
        fields = raw.split(";")
        rows.append((file_name, i, *fields, raw, account, closing, received, header))
    return rows


def land(spark, folder, rows):
    spark.createDataFrame(rows, st.LANDED_SCHEMA).write.mode("append").parquet(folder)


def test_ingest_is_exactly_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="cardspend-test-stream-")
    landing, ingested, ck = f"{base}/landing", f"{base}/ingested", f"{base}/ck"
    jan = feed_rows(
        "conta_1/Fatura_2025-01-10.csv", 1, dt.date(2025, 1, 10), dt.datetime(2025, 1, 12),
        ["05/01/2025;ANA;0001;Lazer;LOJA UM;Única;0;0;10.00",
         "05/01/2025;ANA;0001;Lazer;LOJA UM;Única;0;0;10.00",
         "06/01/2025;ANA;0001;Viagem;SHOP;Única;10.00;5.50;55.00"],
    )
    jan_copy = [jan[0]]  # the same (file, line) landed twice in one delivery
    feb = feed_rows(
        "conta_1/Fatura_2025-02-10.csv", 1, dt.date(2025, 2, 10), dt.datetime(2025, 2, 12),
        ["01/02/2025;ANA;0001;Lazer;LOJA UM;2/3;0;0;30,00", "02/02/2025;ANA;0001;-;PAGAMENTO;Única;0;0;-40.00"],
    )
    skipped = feed_rows("conta_1/extrato.csv", 1, dt.date(2025, 2, 10), dt.datetime(2025, 2, 13),
                        ["03/02/2025;ANA;0001;Lazer;LOJA;Única;0;0;99.00"])
    land(spark, landing, jan + jan_copy)
    st.start_ingest(st.read_landed(spark, landing), ingested, f"{ck}/ingest").awaitTermination()
    land(spark, landing, feb + skipped)
    st.start_ingest(st.read_landed(spark, landing), ingested, f"{ck}/ingest").awaitTermination()
    land(spark, landing, jan)  # the January file landed again, later
    st.start_ingest(st.read_landed(spark, landing), ingested, f"{ck}/ingest").awaitTermination()
    st.start_ingest(st.read_landed(spark, landing), ingested, f"{ck}/ingest").awaitTermination()  # nothing new

    got = sorted((r.source_file, r.line_no) for r in spark.read.parquet(ingested).collect())
    assert got == [("conta_1/Fatura_2025-01-10.csv", 1), ("conta_1/Fatura_2025-01-10.csv", 2),
                   ("conta_1/Fatura_2025-01-10.csv", 3), ("conta_1/Fatura_2025-02-10.csv", 1),
                   ("conta_1/Fatura_2025-02-10.csv", 2)]

    stream = st.read_ingested(spark, ingested)
    st.start_monthly_spend(stream, f"{base}/monthly", f"{ck}/monthly").awaitTermination()
    st.start_foreign_alerts(stream, f"{base}/alerts", f"{ck}/alerts").awaitTermination()
    st.start_statement_totals(stream, f"{base}/totals", f"{ck}/totals").awaitTermination()
    monthly = sorted(tuple(r) for r in st.read_monthly_spend(spark, f"{base}/monthly").collect())
    assert monthly == [(2025, 1, 3, Decimal("75.00"), Decimal("25.00")), (2025, 2, 1, Decimal("30.00"), Decimal("30.00"))]
    alerts = spark.read.parquet(f"{base}/alerts").collect()
    assert [(a.line_no, a.amount_usd) for a in alerts] == [(3, Decimal("10.00"))]
    totals = {r.source_file: (r.lines, r.purchases_total, r.credits_total, r.balance)
              for r in st.read_statement_totals(spark, f"{base}/totals").collect()}
    assert totals == {
        "conta_1/Fatura_2025-01-10.csv": (3, Decimal("75.00"), None, Decimal("75.00")),
        "conta_1/Fatura_2025-02-10.csv": (2, Decimal("30.00"), Decimal("-40.00"), Decimal("-10.00")),
    }


def test_stream_keeps_its_state_on_disk(spark):
    base = tempfile.mkdtemp(prefix="cardspend-test-state-")
    land(spark, f"{base}/landing", feed_rows("conta_1/Fatura_2025-01-10.csv", 1, dt.date(2025, 1, 10), dt.datetime(2025, 1, 12),
                                             ["05/01/2025;ANA;0001;Lazer;LOJA UM;Única;0;0;10.00"]))
    before = spark.conf.get(f"{st.STATE_STORE}.providerClass")
    st.start_ingest(st.read_landed(spark, f"{base}/landing"), f"{base}/ingested", f"{base}/ck").awaitTermination()
    assert glob.glob(f"{base}/ck/state/0/*/*.zip")  # a version of the store on disk; the one in memory writes .delta
    assert spark.conf.get(f"{st.STATE_STORE}.providerClass") == before


def test_streams_accept_the_files_that_the_load_accepts(spark):
    headers = [HEADER, BYTE_ORDER_MARK + HEADER, "Categoria", "Categoria;Categoria", HEADER + ";", HEADER + ";Outra", "", "categoria"]
    names = ["conta_1/Fatura_1.csv", "Fatura_1.csv", "Fatura_1.csv/", "conta_1/fatura_1.csv", "Fatura_1.csv/nota.txt", "Fatura_1.txt"]
    files = spark.createDataFrame([(n, h) for n in names for h in headers], "source_file string, header_text string")
    judged = files.select("source_file", "header_text", st.loadable_file().alias("stream"), rejection().isNull().alias("load"))
    rows = judged.collect()
    assert [r for r in rows if r.stream != r.load] == []
    assert {(r.source_file, r.header_text) for r in rows if r.stream} == {(n, h) for n in names[:2] for h in headers[:3]}
    # Asked of every line that arrives, so the header is taken apart once: in
    # one place with a byte-order mark, in another without.
    plan = files.select(st.loadable_file())._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 2
