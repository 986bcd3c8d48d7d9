"""Measures evaluated the way a dashboard visual evaluates them.

``evaluate`` takes a grouping of dimension attributes and slicer filters
and returns the four base measures per group. The fact is first reduced to
additive parts (purchase sum and count, credit sum, row count) per
dimension id, then joined to the dimensions the grouping and slicers
need, filtered, and regrouped; every base measure is a combination of those
parts, so the result equals evaluating the measure on the filtered fact.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardspend.functions import measures as M
from cardspend.functions.money import MONEY, average_amount, share_of
from cardspend.operators.reports import SINGLE_PAYMENT
from cardspend.operators.star import Star
from cardspend.session import materialize

# Which dimension each sliceable attribute lives in, with its id column.
ATTRIBUTE_DIMENSION = {
    "purchase_date": ("dim_date", "date_id"),
    "day": ("dim_date", "date_id"),
    "month": ("dim_date", "date_id"),
    "quarter": ("dim_date", "date_id"),
    "year": ("dim_date", "date_id"),
    "weekday": ("dim_date", "date_id"),
    "holder_name": ("dim_holder", "holder_id"),
    "card_last4": ("dim_holder", "holder_id"),
    "category_name": ("dim_category", "category_id"),
    "merchant_name": ("dim_merchant", "merchant_id"),
}
INSTALLMENTS_SPLIT = "Parcelado"


def measure_table(star: Star, name: str) -> DataFrame:
    """One base measure over the whole fact, as a one-row table."""
    return star.fact_transaction.agg(M.BASE_MEASURES[name]().alias(name))


def _parts(fact: DataFrame, ids: list[str]) -> DataFrame:
    v = F.col("amount_brl")
    return fact.groupBy(*ids).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.when(v > 0, v)).alias("_pos_sum"),
        F.count_if(v > 0).alias("_pos_n"),
        F.sum(F.when(v < 0, v)).alias("_neg_sum"),
    )


def _combine() -> list[Column]:
    return [
        F.sum("_rows").alias("_rows"),
        F.sum("_pos_sum").alias("_pos_sum"),
        F.sum("_pos_n").alias("_pos_n"),
        F.sum("_neg_sum").alias("_neg_sum"),
    ]


def _measures_from_parts() -> dict[str, Column]:
    count = F.nullif(F.col("_pos_n"), F.lit(0)).cast("bigint")
    return {
        "total_spend": F.col("_pos_sum").cast(MONEY),
        "purchase_count": count,
        "avg_ticket": F.try_divide(F.col("_pos_sum").cast("double"), count.cast("double")),
        "refund_total": F.col("_neg_sum").cast(MONEY),
    }


def evaluate(
    star: Star,
    by: Iterable[str],
    filters: Mapping[str, Iterable] | None = None,
    measures: Iterable[str] = ("total_spend", "purchase_count", "avg_ticket", "refund_total"),
) -> DataFrame:
    """Base measures per group of dimension attributes under slicers.

    ``by`` names attributes such as ``holder_name`` or ``year``; ``filters``
    maps attributes to the values a slicer keeps (null values never pass a
    slicer). One row per group with at least one fact row passing the
    slicers.
    """
    by = list(by)
    filters = dict(filters or {})
    attrs = by + [a for a in filters if a not in by]
    dims: dict[str, list[str]] = {}
    for a in attrs:
        dim, _ = ATTRIBUTE_DIMENSION[a]
        dims.setdefault(dim, []).append(a)
    ids = [ATTRIBUTE_DIMENSION[v[0]][1] for v in dims.values()]
    out = _parts(star.fact_transaction, ids)
    tables = star.tables()
    for dim, dim_attrs in dims.items():
        id_col = ATTRIBUTE_DIMENSION[dim_attrs[0]][1]
        side = tables[dim].select(id_col, *dict.fromkeys(dim_attrs))
        for a in dim_attrs:
            if a in filters:
                side = side.where(F.col(a).isin(*list(filters[a])))
        out = out.join(side, id_col)
    out = out.groupBy(*by).agg(*_combine())
    chosen = _measures_from_parts()
    return out.select(*by, *[chosen[m].alias(m) for m in measures])


def measure_slice(star: Star) -> DataFrame:
    """The four measures per holder name and year, for the years 2024 and
    2025 on the year slicer."""
    return evaluate(star, ["holder_name", "year"], {"year": [2024, 2025]})


def category_share(
    star: Star, by: Iterable[str] = ("year",), filters: Mapping[str, Iterable] | None = None
) -> DataFrame:
    """Each category's share of total spend within the other groupings.

    The denominator removes only the category grouping and any category
    slicer, keeping the other groupings and slicers; category slicers are
    applied after the shares are computed.
    """
    by = [b for b in by if b != "category_name"]
    filters = dict(filters or {})
    category_filter = filters.pop("category_name", None)
    cells = evaluate(star, by + ["category_name"], filters, measures=("total_spend",))
    whole = F.sum("total_spend").over(Window.partitionBy(*by))
    out = cells.withColumn("category_share", share_of(F.col("total_spend"), whole))
    if category_filter is not None:
        out = out.where(F.col("category_name").isin(*list(category_filter)))
    return out.select(*by, "category_name", "total_spend", "category_share")


def dash_kpi_cards(star: Star) -> DataFrame:
    """KPI cards per value of the year slicer: total spend, purchase count
    and average ticket to the cent."""
    cells = evaluate(star, ["year"], measures=("total_spend", "purchase_count"))
    return cells.select(
        "year",
        "total_spend",
        "purchase_count",
        average_amount(F.col("total_spend"), F.col("purchase_count")).alias("avg_ticket"),
    ).orderBy(F.asc_nulls_last("year"))


def dash_category_spend(star: Star) -> DataFrame:
    """Every category with its purchase total and count, no top-n limit."""
    parts = _parts(star.fact_transaction.where(F.col("amount_brl") > 0), ["category_id"])
    out = star.dim_category.join(parts, "category_id", "left")
    return out.select(
        "category_name",
        F.col("_pos_sum").cast(MONEY).alias("total_spend"),
        F.nullif(F.col("_pos_n"), F.lit(0)).cast("bigint").alias("purchase_count"),
    ).orderBy(F.desc_nulls_last("total_spend"), F.asc("category_name"))


def dash_holder_share(star: Star) -> DataFrame:
    """Each holder name's purchase total and share of all purchases."""
    cells = evaluate(star, ["holder_name"], measures=("total_spend",)).where(
        F.col("total_spend").isNotNull()
    )
    whole = cells.agg(F.sum("total_spend")).scalar()
    return cells.select(
        "holder_name", "total_spend", share_of(F.col("total_spend"), whole).alias("share")
    ).orderBy(F.desc("total_spend"), F.asc("holder_name"))


def payment_type() -> Column:
    return F.when(F.col("installment_count") == 1, F.lit(SINGLE_PAYMENT)).otherwise(F.lit(INSTALLMENTS_SPLIT))


def dash_single_vs_installment(star: Star) -> DataFrame:
    """Purchases paid at once versus in installments (any other count,
    null included)."""
    agg = (
        star.fact_transaction.where(F.col("amount_brl") > 0)
        .groupBy(payment_type().alias("payment_type"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount_brl").alias("s"))
    )
    return agg.select(
        "payment_type", F.col("n").cast("bigint").alias("purchase_count"), F.col("s").cast(MONEY).alias("total_spend")
    ).orderBy(F.desc("total_spend"))


def dash_overview_slicers(star: Star) -> DataFrame:
    """KPI cards, category bars and monthly line for every setting of the
    holder and year slicers, unset (null) included.

    Purchases are summed per holder name, category and month first; each of
    these few sums then counts for the settings and visuals that show it.
    """
    sums = _parts(star.fact_transaction.where(F.col("amount_brl") > 0), ["holder_id", "category_id", "date_id"])
    cells = (
        sums.join(star.dim_holder.select("holder_id", "holder_name"), "holder_id")
        .join(star.dim_category, "category_id")
        .join(star.dim_date.select("date_id", "year", "month"), "date_id")
        .groupBy("holder_name", "category_name", "year", "month")
        .agg(F.sum("_pos_sum").alias("s"), F.sum("_pos_n").alias("n"))
    )
    text, number = F.lit(None).cast("string"), F.lit(None).cast("int")

    def shown(visual: str, category: Column, year: Column, month: Column) -> Column:
        return F.struct(F.lit(visual).alias("visual"), category.alias("category_name"), year.alias("year"), month.alias("month"))

    visuals = F.array(
        shown("kpi", text, number, number),
        shown("category", F.col("category_name"), number, number),
        shown("month", text, F.col("year"), F.col("month")),
    )
    years = F.when(F.col("year").isNull(), F.array(number)).otherwise(F.array(number, F.col("year")))
    rows = (
        cells.withColumn("holder_choice", F.explode(F.array(text, F.col("holder_name"))))
        .withColumn("year_choice", F.explode(years))
        .select("holder_choice", "year_choice", F.explode(visuals).alias("v"), "s", "n")
        .select("v.*", "holder_choice", "year_choice", "s", "n")
    )
    keys = ["visual", "holder_choice", "year_choice", "category_name", "year", "month"]
    out = rows.groupBy(*keys).agg(F.sum("s").cast(MONEY).alias("total_spend"), F.sum("n").alias("purchase_count"))
    return out.withColumn("avg_ticket", average_amount(F.col("total_spend"), F.col("purchase_count")))


def dash_detail_slicers(star: Star, top: int = 10) -> DataFrame:
    """The holder and payment dashboards' data for every setting of the holder
    and year slicers, unset (null) included.

    Purchases are summed by what the visuals show first; each of these sums
    then counts for the settings and visuals that show it. Of the merchants,
    the ``top`` largest of each setting appear.
    """
    text, number = F.lit(None).cast("string"), F.lit(None).cast("int")
    purchases = star.fact_transaction.where("amount_brl > 0")
    dates = star.dim_date.select("date_id", "year", "month", "weekday")
    holders = star.dim_holder.select("holder_id", "holder_name")
    amounts = F.sum("amount_brl").alias("s"), F.count(F.lit(1)).alias("n")

    def settings(cells: DataFrame, *shown: Column) -> DataFrame:
        """Sums of ``cells`` for each setting and each of the ``shown`` rows."""
        years = F.when(F.col("year").isNull(), F.array(number)).otherwise(F.array(number, F.col("year")))
        rows = cells.withColumn("holder_choice", F.explode(F.array(text, F.col("holder_name")))).withColumn("year_choice", F.explode(years))
        rows = rows.select("holder_choice", "year_choice", F.explode(F.array(*shown)).alias("v"), "s", "n").select("v.*", "holder_choice", "year_choice", "s", "n")
        keys = [c for c in rows.columns if c not in ("s", "n")]
        return rows.groupBy(*keys).agg(F.sum("s").cast(MONEY).alias("total"), F.sum("n").alias("purchases"))

    def row(visual: str, label: Column, year: Column = number, month: Column = number) -> Column:
        return F.struct(F.lit(visual).alias("visual"), label.alias("label"), year.alias("year"), month.alias("month"))

    cells = purchases.groupBy("holder_id", "date_id", payment_type().alias("payment_type")).agg(*amounts).join(holders, "holder_id").join(dates, "date_id")
    cells = cells.groupBy("holder_name", "year", "month", "weekday", "payment_type").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    holder = F.col("holder_name")
    few = materialize(settings(
        cells,
        row("holder_month", holder, F.col("year"), F.col("month")),
        row("holder", holder),
        row("payment", F.col("payment_type")),
        row("weekday", F.col("weekday")),
    ), "visuals")
    by_merchant = purchases.groupBy("holder_id", "date_id", "merchant_id").agg(*amounts).join(holders, "holder_id").join(dates, "date_id")
    by_merchant = by_merchant.groupBy("holder_name", "year", "merchant_id").agg(F.sum("s").alias("s"), F.sum("n").alias("n")).join(star.dim_merchant, "merchant_id")
    largest = Window.partitionBy("holder_choice", "year_choice").orderBy(F.desc("total"), "label")
    merchants = settings(by_merchant, row("merchant", F.col("merchant_name"))).withColumn("rank", F.row_number().over(largest)).where(F.col("rank") <= top)
    whole = few.where("visual = 'payment'").groupBy(F.col("holder_choice").alias("_h"), F.col("year_choice").alias("_y")).agg(F.sum("total").alias("_all"))
    every = few.unionByName(merchants.drop("rank"))
    same = F.col("holder_choice").eqNullSafe(F.col("_h")) & F.col("year_choice").eqNullSafe(F.col("_y"))
    return every.join(whole, same).select(
        "visual", "holder_choice", "year_choice", "label", "year", "month", "purchases", "total",
        average_amount(F.col("total"), F.col("purchases")).alias("avg_ticket"),
        share_of(F.col("total"), F.col("_all")).alias("share"),
    )
