"""Business reports over the star schema.

Every report aggregates the fact on dimension ids first and joins the
dimensions to that aggregate, not to the fact: the map-side partial
aggregate shrinks a hot key (a popular merchant, the null date) to one row
per task before any shuffle, and the joins then touch at most one row per
dimension member instead of one per transaction. Attributes that are not
one-to-one with an id (a holder name over several cards, a month over many
dates) are regrouped after the join, which is exact for counts, sums,
minimums and maximums.

A purchase is a fact row with ``amount_brl > 0`` and a credit one with
``amount_brl < 0``. Money is exact; averages and percentages are rounded
half away from zero to the cent from integer cents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardspend.functions.money import MONEY, average_amount, percent_of
from cardspend.operators.star import Star

# Payment-type labels of the installment report: single payment, two to six
# installments (with an en dash), seven or more.
SINGLE_PAYMENT = "À Vista"
SHORT_INSTALLMENTS = "Parcelado (2–6x)"
LONG_INSTALLMENTS = "Parcelado (7x+)"
TOP_N = 10


def purchases(star: Star) -> DataFrame:
    return star.fact_transaction.where(F.col("amount_brl") > 0)


def credits(star: Star) -> DataFrame:
    return star.fact_transaction.where(F.col("amount_brl") < 0)


def _partial(df: DataFrame, keys: list[str], with_extremes: bool = False) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("amount_brl").alias("s")]
    if with_extremes:
        aggs += [F.max("amount_brl").alias("hi"), F.min("amount_brl").alias("lo")]
    return df.groupBy(*keys).agg(*aggs)


def _money(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast(MONEY)


def _with_date(agg: DataFrame, star: Star, *parts: str) -> DataFrame:
    return agg.join(star.dim_date.select("date_id", *parts), "date_id")


def overall_kpis(star: Star) -> DataFrame:
    """One row over every fact row: counts, net totals, extremes, cards,
    categories and credits."""
    f = star.fact_transaction
    v = F.col("amount_brl")
    # The distinct counts are scalar subqueries that read only the two id
    # columns (the optimiser merges them into one pass); inside the main
    # aggregate they would make Spark expand every fact row, with all of its
    # aggregated columns, three times before the partial aggregation.
    cards = f.agg(F.count_distinct("holder_id")).scalar()
    categories = f.agg(F.count_distinct("category_id")).scalar()
    agg = f.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(v).alias("net"),
        F.max(v).alias("max_amount"),
        F.min(v).alias("min_amount"),
        F.count_if(v < 0).alias("refunds"),
        F.sum(F.when(v < 0, v)).alias("refund_total"),
    ).withColumns({"cards": cards, "categories": categories})
    return agg.select(
        F.col("transactions").cast("bigint"),
        _money("net").alias("net_total"),
        average_amount(F.col("net"), F.col("transactions")).alias("avg_amount"),
        _money("max_amount").alias("max_amount"),
        _money("min_amount").alias("min_amount"),
        F.col("cards").cast("bigint"),
        F.col("categories").cast("bigint"),
        F.col("refunds").cast("bigint"),
        _money("refund_total").alias("refund_total"),
    )


def spend_by_card(star: Star) -> DataFrame:
    """Purchases per holder name and card, largest total first."""
    agg = _partial(purchases(star), ["holder_id"])
    out = agg.join(star.dim_holder, "holder_id")
    return out.select(
        "holder_name",
        "card_last4",
        F.col("n").cast("bigint").alias("purchases"),
        _money("s").alias("total"),
        average_amount(F.col("s"), F.col("n")).alias("avg_ticket"),
    ).orderBy(F.desc("total"), F.asc_nulls_last("holder_name"), F.asc_nulls_last("card_last4"))


def spend_by_holder_month(star: Star) -> DataFrame:
    """Monthly purchases per holder name over all of that name's cards."""
    agg = _partial(purchases(star), ["holder_id", "date_id"])
    agg = agg.join(star.dim_holder.select("holder_id", "holder_name"), "holder_id")
    agg = _with_date(agg, star, "year", "month")
    out = agg.groupBy("holder_name", "year", "month").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    return out.select(
        "holder_name",
        "year",
        "month",
        F.col("n").cast("bigint").alias("purchases"),
        _money("s").alias("total"),
    ).orderBy(F.asc_nulls_last("holder_name"), F.asc_nulls_last("year"), F.asc_nulls_last("month"))


def top_categories(star: Star, n: int = TOP_N) -> DataFrame:
    """The ``n`` categories with the largest purchase totals, with their
    percent of all purchases (over every category, not only the top)."""
    agg = _partial(purchases(star), ["category_id"])
    agg = agg.join(star.dim_category, "category_id")
    # The grand total is a scalar subquery over the per-category aggregate
    # (no second pass over the fact, and no window pulling every category
    # into one partition).
    grand = agg.agg(F.sum("s")).scalar()
    agg = agg.withColumn("grand", grand)
    return (
        agg.select(
            "category_name",
            F.col("n").cast("bigint").alias("purchases"),
            _money("s").alias("total"),
            average_amount(F.col("s"), F.col("n")).alias("avg_ticket"),
            percent_of(F.col("s"), F.col("grand")).alias("pct_total"),
        )
        .orderBy(F.desc("total"), F.asc("category_name"))
        .limit(n)
    )


def monthly_spend(star: Star) -> DataFrame:
    """Monthly purchase series by purchase date; null dates form one row."""
    agg = _with_date(_partial(purchases(star), ["date_id"]), star, "year", "month")
    out = agg.groupBy("year", "month").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    return out.select(
        "year",
        "month",
        F.col("n").cast("bigint").alias("purchases"),
        _money("s").alias("total"),
        average_amount(F.col("s"), F.col("n")).alias("avg_ticket"),
    ).orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))


def holder_comparison(star: Star) -> DataFrame:
    """Holder names compared over all their cards."""
    agg = _partial(purchases(star), ["holder_id"], with_extremes=True)
    agg = agg.join(star.dim_holder.select("holder_id", "holder_name"), "holder_id")
    out = agg.groupBy("holder_name").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.max("hi").alias("hi"), F.min("lo").alias("lo")
    )
    return out.select(
        "holder_name",
        F.col("n").cast("bigint").alias("purchases"),
        _money("s").alias("total"),
        average_amount(F.col("s"), F.col("n")).alias("avg_ticket"),
        _money("hi").alias("max_purchase"),
        _money("lo").alias("min_purchase"),
    ).orderBy(F.desc("total"), F.asc("holder_name"))


def top_merchants(star: Star, n: int = TOP_N) -> DataFrame:
    """The ``n`` merchants with the largest purchase totals."""
    agg = _partial(purchases(star), ["merchant_id"])
    agg = agg.join(star.dim_merchant, "merchant_id")
    return (
        agg.select(
            "merchant_name",
            F.col("n").cast("bigint").alias("visits"),
            _money("s").alias("total"),
            average_amount(F.col("s"), F.col("n")).alias("avg_ticket"),
        )
        .orderBy(F.desc("total"), F.asc("merchant_name"))
        .limit(n)
    )


def payment_type(count: Column | str = "installment_count") -> Column:
    """Single payment, two to six installments, or the rest (seven or more,
    and also null, zero or negative counts)."""
    c = F.col(count) if isinstance(count, str) else count
    return (
        F.when(c == 1, F.lit(SINGLE_PAYMENT))
        .when(c.between(2, 6), F.lit(SHORT_INSTALLMENTS))
        .otherwise(F.lit(LONG_INSTALLMENTS))
    )


def installment_mix(star: Star) -> DataFrame:
    """Purchases split by payment type."""
    agg = purchases(star).groupBy(payment_type().alias("payment_type")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount_brl").alias("s")
    )
    return agg.select(
        "payment_type",
        F.col("n").cast("bigint").alias("purchases"),
        _money("s").alias("total"),
        average_amount(F.col("s"), F.col("n")).alias("avg_ticket"),
    ).orderBy(F.desc("total"), F.asc("payment_type"))


def spend_by_weekday(star: Star) -> DataFrame:
    """Purchases per weekday of the purchase date, by value."""
    agg = _with_date(_partial(purchases(star), ["date_id"]), star, "weekday")
    out = agg.groupBy("weekday").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    return out.select(
        "weekday",
        F.col("n").cast("bigint").alias("purchases"),
        _money("s").alias("total"),
        average_amount(F.col("s"), F.col("n")).alias("avg_ticket"),
    ).orderBy(F.desc("total"), F.asc_nulls_last("weekday"))


def refunds_by_holder_category(star: Star) -> DataFrame:
    """Credits (refunds and bill payments) per holder name and category,
    most negative first."""
    agg = _partial(credits(star), ["holder_id", "category_id"])
    agg = agg.join(star.dim_holder.select("holder_id", "holder_name"), "holder_id")
    agg = agg.join(star.dim_category, "category_id")
    out = agg.groupBy("holder_name", "category_name").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    return out.select(
        "holder_name",
        "category_name",
        F.col("n").cast("bigint").alias("refunds"),
        _money("s").alias("refund_total"),
    ).orderBy(F.asc("refund_total"), F.asc("holder_name"), F.asc("category_name"))


def foreign_transactions(star: Star) -> DataFrame:
    """Every row charged in US dollars, whatever its BRL sign, largest BRL
    first; the rate is shown to four places."""
    f = star.fact_transaction.where(F.col("amount_usd") > 0)
    out = f.join(star.dim_holder.select("holder_id", "holder_name"), "holder_id")
    out = out.join(star.dim_merchant, "merchant_id")
    out = out.join(star.dim_date.select("date_id", "purchase_date"), "date_id")
    return out.select(
        "holder_name",
        "merchant_name",
        "purchase_date",
        "amount_usd",
        F.round("fx_rate", 4).cast("decimal(18,4)").alias("fx_rate"),
        "amount_brl",
    ).orderBy(F.desc("amount_brl"))


def quarterly_spend(star: Star) -> DataFrame:
    """Purchases per calendar quarter of the purchase date."""
    agg = _with_date(_partial(purchases(star), ["date_id"]), star, "year", "quarter")
    out = agg.groupBy("year", "quarter").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    return out.select(
        "year", "quarter", F.col("n").cast("bigint").alias("purchases"), _money("s").alias("total")
    ).orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("quarter"))


def category_month_heatmap(star: Star) -> DataFrame:
    """Purchase totals per month and category in long form."""
    agg = _partial(purchases(star), ["date_id", "category_id"])
    agg = _with_date(agg, star, "year", "month")
    agg = agg.join(star.dim_category, "category_id")
    out = agg.groupBy("year", "month", "category_name").agg(F.sum("s").alias("s"))
    return out.select("year", "month", "category_name", _money("s").alias("total")).orderBy(
        F.asc_nulls_last("year"), F.asc_nulls_last("month"), F.desc("total"), F.asc("category_name")
    )


def holder_category_rollup(star: Star) -> DataFrame:
    """Purchase totals per holder name and category, with a subtotal per
    holder name and a grand total, in one result."""
    agg = _partial(purchases(star), ["holder_id", "category_id"])
    agg = agg.join(star.dim_holder.select("holder_id", "holder_name"), "holder_id")
    agg = agg.join(star.dim_category, "category_id")
    out = agg.rollup("holder_name", "category_name").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.grouping_id().alias("g")
    )
    level = F.when(F.col("g") == 0, "holder_category").when(F.col("g") == 1, "holder").otherwise("all")
    return out.select(
        level.alias("level"),
        "holder_name",
        "category_name",
        F.col("n").cast("bigint").alias("purchases"),
        _money("s").alias("total"),
    )


# Hash buckets per month for the first ranking phase of top_merchants_by_month.
RANK_BUCKETS = 64


def top_merchants_by_month(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` merchants with the largest purchase totals in each month.

    Ranking runs in two phases: the top ``n`` within (month, hash bucket of
    the merchant), then the top ``n`` of those per month, so the final
    ranking per month sorts at most ``n * RANK_BUCKETS`` rows.
    """
    agg = _partial(purchases(star), ["date_id", "merchant_id"])
    agg = _with_date(agg, star, "year", "month").where(F.col("year").isNotNull())
    agg = agg.groupBy("year", "month", "merchant_id").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    agg = agg.join(star.dim_merchant, "merchant_id")
    order = [F.desc("s"), F.asc("merchant_name")]
    bucket = F.pmod(F.xxhash64("merchant_id"), F.lit(RANK_BUCKETS))
    first = agg.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("year", "month", "_b").orderBy(*order))
    ).where(F.col("_r") <= n)
    rank = F.row_number().over(Window.partitionBy("year", "month").orderBy(*order))
    return (
        first.withColumn("merchant_rank", rank)
        .where(F.col("merchant_rank") <= n)
        .select(
            "year",
            "month",
            F.col("merchant_rank").cast("int"),
            "merchant_name",
            F.col("n").cast("bigint").alias("purchases"),
            _money("s").alias("total"),
        )
        .orderBy("year", "month", "merchant_rank")
    )


def month_over_month_spend(star: Star) -> DataFrame:
    """Monthly purchase totals with the change from the calendar month
    before, in value and percent."""
    agg = _with_date(_partial(purchases(star), ["date_id"]), star, "year", "month")
    monthly = (
        agg.where(F.col("year").isNotNull())
        .groupBy("year", "month")
        .agg(F.sum("s").alias("total"))
        .withColumn("_m", F.col("year") * 12 + F.col("month") - 1)
    )
    prev = monthly.select((F.col("_m") + 1).alias("_m"), F.col("total").alias("prev_total"))
    out = monthly.join(prev, "_m", "left")
    change = F.col("total") - F.col("prev_total")
    return out.select(
        "year",
        "month",
        _money("total").alias("total"),
        _money("prev_total").alias("prev_total"),
        _money(change).alias("change"),
        percent_of(change, F.col("prev_total")).alias("pct_change"),
    ).orderBy("year", "month")


def transactions(star: Star) -> DataFrame:
    """Every fact row with the values of its dimension rows."""
    out = star.fact_transaction.join(star.dim_date.select("date_id", "purchase_date"), "date_id")
    out = out.join(star.dim_holder, "holder_id").join(star.dim_category, "category_id").join(star.dim_merchant, "merchant_id")
    names = ["purchase_date", "holder_name", "card_last4", "category_name", "merchant_name"]
    amounts = ["amount_brl", "amount_usd", "fx_rate", "installment_text", "installment_number", "installment_count"]
    return out.select("transaction_id", *names, *amounts)


# The business reports and the column that adds up to each one's total.
REPORTS = {
    overall_kpis: "net_total",
    spend_by_card: "total",
    spend_by_holder_month: "total",
    top_categories: "total",
    monthly_spend: "total",
    holder_comparison: "total",
    top_merchants: "total",
    installment_mix: "total",
    spend_by_weekday: "total",
    refunds_by_holder_category: "refund_total",
    foreign_transactions: "amount_brl",
    quarterly_spend: "total",
    category_month_heatmap: "total",
}


def store_reports(star: Star, location: str) -> DataFrame:
    """Store every business report as a table of its name below ``location``;
    returns each one's number of rows and total, as read back."""
    spark, summaries = star.fact_transaction.sparkSession, []
    for report, column in REPORTS.items():
        path = f"{location}/{report.__name__}"
        report(star).write.parquet(path)
        summaries.append(
            spark.read.parquet(path).agg(
                F.lit(report.__name__).alias("report"), F.count(F.lit(1)).alias("row_count"), F.sum(column).cast(MONEY).alias("total")
            )
        )
    return reduce(DataFrame.unionAll, summaries)
