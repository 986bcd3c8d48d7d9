"""Laws every load must satisfy, checked on the smallest table folder."""

from pyspark.sql import functions as F

from cardspend.functions import measures as M
from cardspend.operators import reports
from cardspend.plans.load import prepare_load, prepared
from cardspend.sources.landing import Landing, read_landing


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_fact_rows_keys_and_orphans(spark, small_dir):
    p = prepared(spark, small_dir)
    star = p.star
    fact = star.fact_transaction
    assert fact.count() == p.clean.count()
    for name, key in (("dim_date", "date_id"), ("dim_holder", "holder_id"), ("dim_category", "category_id"),
                      ("dim_merchant", "merchant_id"), ("fact_transaction", "transaction_id")):
        table = star.tables()[name]
        ids = sorted(r[0] for r in table.select(key).collect())
        assert ids == list(range(1, len(ids) + 1)), name
        if name != "fact_transaction":
            assert fact.join(table, key, "left_anti").count() == 0
            assert fact.where(F.col(key).isNull()).count() == 0


def test_report_totals_add_up_to_the_measures(spark, small_dir):
    star = prepared(spark, small_dir).star
    m = star.fact_transaction.agg(M.total_spend().alias("t"), M.refund_total().alias("r")).first()
    kpi = reports.overall_kpis(star).first()
    assert kpi.net_total == m.t + m.r
    for report, column in (
        (reports.spend_by_card, "total"),
        (reports.spend_by_holder_month, "total"),
        (reports.monthly_spend, "total"),
        (reports.holder_comparison, "total"),
        (reports.installment_mix, "total"),
        (reports.spend_by_weekday, "total"),
        (reports.quarterly_spend, "total"),
        (reports.category_month_heatmap, "total"),
    ):
        assert sum(r[column] for r in report(star).collect()) == m.t, report.__name__


def test_repartitioned_input_and_second_load_give_the_same_tables(spark, small_dir):
    land = read_landing(spark, small_dir)
    first = prepare_load(land).star.tables()
    shuffled = Landing(files=land.files.repartition(3), lines=land.lines.repartition(11, "line_no"), cards=land.cards)
    second = prepare_load(shuffled).star.tables()
    for name in first:
        assert rows(first[name]) == rows(second[name]), name
