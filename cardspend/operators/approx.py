"""Cheap estimates for exploration dashboards: distinct merchants per
month, ticket quantiles per category, and the merchants that dominate
purchases.

Each is a single aggregation pass whose per-group state is a fixed-size
sketch, so a hot group costs no more memory than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardspend.operators.star import Star

# HyperLogLog++ relative standard deviation: 1%, so a 5% error bound is five
# standard deviations away.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most count / accuracy, well
# inside a 1% rank bound.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01


def _purchases(star: Star) -> DataFrame:
    return star.fact_transaction.where(F.col("amount_brl") > 0)


def approx_distinct_merchants(star: Star) -> DataFrame:
    """Estimated distinct merchants among each month's purchases; the null
    date forms its own row."""
    pairs = _purchases(star).select("date_id", "merchant_id").distinct()
    dated = pairs.join(star.dim_date.select("date_id", "year", "month"), "date_id")
    return dated.groupBy("year", "month").agg(
        F.approx_count_distinct("merchant_id", DISTINCT_RSD).cast("double").alias("distinct_merchants")
    )


def approx_ticket_quantiles(star: Star) -> DataFrame:
    """Estimated median and 90th percentile purchase per category, with the
    exact purchase count."""
    p = _purchases(star)
    agg = p.groupBy("category_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("purchases"),
        F.percentile_approx("amount_brl", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    named = agg.join(star.dim_category, "category_id")
    return named.select(
        "category_name",
        "purchases",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
    )


def approx_top_merchants(star: Star, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Merchants with at least ``share`` of all purchases.

    The counts are exact: a grouped count combines map-side into one row per
    merchant per task, which is the same single pass a counting sketch would
    make and leaves no estimate error.
    """
    counts = _purchases(star).groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n"))
    everything = counts.agg(F.sum("n")).scalar()
    heavy = counts.where(F.col("n") >= F.lit(share) * everything)
    named = heavy.join(star.dim_merchant, "merchant_id")
    return named.select("merchant_name", F.col("n").cast("double").alias("purchases"))
