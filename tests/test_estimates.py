"""Sketch-based estimates stay inside their stated error of the exact answer."""

import math

from pyspark.sql import functions as F

from cardspend.plans import jobs
from cardspend.plans.load import prepared


def test_estimates_against_exact(spark, small_dir):
    star = prepared(spark, small_dir).star
    p = star.fact_transaction.where(F.col("amount_brl") > 0)
    p = p.join(star.dim_date, "date_id").join(star.dim_merchant, "merchant_id").join(star.dim_category, "category_id")
    exact_distinct = {(r.year, r.month): r.n for r in p.groupBy("year", "month").agg(F.count_distinct("merchant_name").alias("n")).collect()}
    for r in jobs.approx_distinct_merchants(spark, small_dir).collect():
        assert abs(r.distinct_merchants - exact_distinct[(r.year, r.month)]) <= 0.05 * exact_distinct[(r.year, r.month)]
    assert len(exact_distinct) == jobs.approx_distinct_merchants(spark, small_dir).count()

    amounts = {}
    for r in p.select("category_name", "amount_brl").collect():
        amounts.setdefault(r.category_name, []).append(float(r.amount_brl))
    for r in jobs.approx_ticket_quantiles(spark, small_dir).collect():
        values = sorted(amounts[r.category_name])
        assert r.purchases == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(values))
            tolerance = max(1, 0.01 * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tolerance

    counts = {r.merchant_name: r.n for r in p.groupBy("merchant_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {r.merchant_name: r.purchases for r in jobs.approx_top_merchants(spark, small_dir).collect()}
    assert {m for m, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[m] >= 0.009 * total and abs(got[m] - counts[m]) <= 0.001 * total for m in got)
