"""The star schema: four dimensions and the transaction fact.

Builders read the cleaned staging table (materialised once) and return
DataFrames. Dimension keys are dense in a fixed binary order; the fact is
numbered in source order (file path, then line number) so a rebuild of the
same input gives identical tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardspend.operators.clean import calendar_parts
from cardspend.operators.keys import dense_from_order_id, range_ordered, with_dense_key, with_dense_line_key
from cardspend.session import materialize

FACT_COLUMNS = (
    "transaction_id",
    "date_id",
    "holder_id",
    "category_id",
    "merchant_id",
    "amount_brl",
    "amount_usd",
    "fx_rate",
    "installment_text",
    "installment_number",
    "installment_count",
)


@dataclass(frozen=True)
class Star:
    dim_date: DataFrame
    dim_holder: DataFrame
    dim_category: DataFrame
    dim_merchant: DataFrame
    fact_transaction: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_holder": self.dim_holder,
            "dim_category": self.dim_category,
            "dim_merchant": self.dim_merchant,
            "fact_transaction": self.fact_transaction,
        }


def build_dim_date(clean: DataFrame) -> DataFrame:
    """Distinct purchase dates with calendar parts, keyed in date order, the
    null date (if any) last."""
    dates = clean.select("purchase_date").distinct()
    keyed = with_dense_key(dates, [F.col("purchase_date").asc_nulls_last()], "date_id")
    return calendar_parts(keyed).select(
        "date_id",
        "purchase_date",
        F.col("day").cast("int").alias("day"),
        F.col("month").cast("int").alias("month"),
        F.col("quarter").cast("int").alias("quarter"),
        F.col("year").cast("int").alias("year"),
        "weekday",
    )


def build_dim_holder(clean: DataFrame) -> DataFrame:
    """Distinct (holder name, card digits) pairs keyed by name, then card,
    a null card last within its name."""
    pairs = clean.select("holder_name", "card_last4").distinct()
    order = [F.col("holder_name").asc_nulls_last(), F.col("card_last4").asc_nulls_last()]
    return with_dense_key(pairs, order, "holder_id").select("holder_id", "holder_name", "card_last4")


def build_dim_category(clean: DataFrame) -> DataFrame:
    """Distinct category names keyed in binary name order."""
    names = clean.select("category_name").distinct()
    keyed = with_dense_key(names, [F.col("category_name").asc_nulls_last()], "category_id")
    return keyed.select("category_id", "category_name")


def build_dim_merchant(clean: DataFrame) -> DataFrame:
    """Distinct merchant descriptors keyed in binary name order."""
    names = clean.select("merchant_name").distinct()
    keyed = with_dense_key(names, [F.col("merchant_name").asc_nulls_last()], "merchant_id")
    return keyed.select("merchant_id", "merchant_name")


def resolve_keys(
    clean: DataFrame,
    dim_date: DataFrame,
    dim_holder: DataFrame,
    dim_category: DataFrame,
    dim_merchant: DataFrame,
) -> DataFrame:
    """Add the four dimension ids to every cleaned line.

    Left lookups keep every line; null matches null, so a line with a null
    date or card finds the dimension's null member. Each dimension side is
    broadcast only when its row count is under the broadcast bound.
    """
    d = dim_date.select(F.col("date_id"), F.col("purchase_date").alias("_d_date"))
    h = dim_holder.select(
        "holder_id", F.col("holder_name").alias("_h_name"), F.col("card_last4").alias("_h_card")
    )
    c = dim_category.select("category_id", F.col("category_name").alias("_c_name"))
    m = dim_merchant.select("merchant_id", F.col("merchant_name").alias("_m_name"))
    out = clean.join(d, clean["purchase_date"].eqNullSafe(F.col("_d_date")), "left")
    out = out.join(h, (out["holder_name"].eqNullSafe(F.col("_h_name"))) & (out["card_last4"].eqNullSafe(F.col("_h_card"))), "left")
    out = out.join(c, out["category_name"].eqNullSafe(F.col("_c_name")), "left")
    out = out.join(m, out["merchant_name"].eqNullSafe(F.col("_m_name")), "left")
    return out.drop("_d_date", "_h_name", "_h_card", "_c_name", "_m_name")


def stage_clean_lines(clean: DataFrame) -> DataFrame:
    """The cleaned lines computed once into storage; every table builder
    reads this copy instead of re-running the parse and clean-up."""
    return materialize(clean, "clean_lines")


def build_fact(staged: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The transaction fact: one row per cleaned line with its four
    dimension ids, ``transaction_id`` dense in (source_file, line_no)
    order.

    The ids are looked up first, so that the numbering moves and sorts these
    and not the names."""
    keyed = resolve_keys(staged, dims["dim_date"], dims["dim_holder"], dims["dim_category"], dims["dim_merchant"])
    keyed = keyed.select("source_file", "line_no", *FACT_COLUMNS[1:])
    return with_dense_line_key(keyed, "transaction_id", counted=staged).select(*FACT_COLUMNS)


# Kind tags of the fused member table, and each dimension's natural keys
# mapped onto its generic columns (d: a date, s1 and s2: texts).
_MEMBER_KINDS = {
    "dim_category": ("category", None, "category_name", None),
    "dim_date": ("date", "purchase_date", None, None),
    "dim_holder": ("holder", None, "holder_name", "card_last4"),
    "dim_merchant": ("merchant", None, "merchant_name", None),
}


def dimension_members(staged: DataFrame) -> DataFrame:
    """The distinct natural keys of all four dimensions in one tagged table
    (``kind``, a date ``d`` and texts ``s1``, ``s2``)."""
    parts = []
    for kind, d, s1, s2 in _MEMBER_KINDS.values():
        parts.append(
            staged.select(
                F.lit(kind).alias("kind"),
                (F.col(d) if d else F.lit(None).cast("date")).alias("d"),
                (F.col(s1) if s1 else F.lit(None).cast("string")).alias("s1"),
                (F.col(s2) if s2 else F.lit(None).cast("string")).alias("s2"),
            )
        )
    members = parts[0]
    for p in parts[1:]:
        members = members.unionByName(p)
    return members.distinct()


def number_members(members: DataFrame, base_ids: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """Dense ids per dimension kind in natural-key order.

    All kinds are numbered in one range-partitioned pass; each kind's ids
    are the global numbers minus the members of the kinds sorted before
    it, plus the kind's base id from ``base_ids`` (``kind``, ``base``), so
    new members can continue after existing ones.
    """
    within = [F.col("d").asc_nulls_last(), F.col("s1").asc_nulls_last(), F.col("s2").asc_nulls_last()]
    order = [F.col("kind").asc(), *within]
    ranged = range_ordered(members, order, partitions)
    kind_sizes = ranged.groupBy("kind").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("kind").rowsBetween(Window.unboundedPreceding, -1)
    # One row per dimension kind: a four-row table, safe to broadcast.
    starts = kind_sizes.select("kind", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    if base_ids is not None:
        starts = starts.join(base_ids, "kind", "left").withColumn(
            "_start", F.col("_start") - F.coalesce(F.col("base"), F.lit(0))
        ).drop("base")
    numbered = dense_from_order_id(ranged, "_gid").join(F.broadcast(starts), "kind")
    return numbered.select("kind", (F.col("_gid") - F.col("_start")).cast("bigint").alias("id"), "d", "s1", "s2")


def dimensions_from_members(keyed: DataFrame) -> dict[str, DataFrame]:
    """The four dimension tables from a numbered member table."""

    def kind(k: str) -> DataFrame:
        return keyed.where(F.col("kind") == k)

    dim_date = calendar_parts(
        kind("date").select(F.col("id").alias("date_id"), F.col("d").alias("purchase_date"))
    ).select(
        "date_id",
        "purchase_date",
        *[F.col(c).cast("int").alias(c) for c in ("day", "month", "quarter", "year")],
        "weekday",
    )
    return {
        "dim_date": dim_date,
        "dim_holder": kind("holder").select(
            F.col("id").alias("holder_id"), F.col("s1").alias("holder_name"), F.col("s2").alias("card_last4")
        ),
        "dim_category": kind("category").select(F.col("id").alias("category_id"), F.col("s1").alias("category_name")),
        "dim_merchant": kind("merchant").select(F.col("id").alias("merchant_id"), F.col("s1").alias("merchant_name")),
    }


def build_dimensions(staged: DataFrame, partitions: int | None = None) -> dict[str, DataFrame]:
    """All four dimensions in one pass.

    The natural keys of every dimension go into one tagged member table,
    which is deduplicated, range-numbered and written once, partitioned by
    kind. This costs one distinct, one range shuffle and one write for the
    four dimensions together.
    """
    members = materialize(dimension_members(staged), "dimension_members")
    keyed = materialize(number_members(members, None, partitions), "dimensions", ["kind"])
    return dimensions_from_members(keyed)


def build_star(clean: DataFrame, partitions: int | None = None) -> tuple[Star, DataFrame]:
    """All five tables from the cleaned lines, each stored once.

    Returns the star and the staged lines (cleaned, in source order, with
    whatever lineage columns ``clean`` carried).
    """
    staged = stage_clean_lines(clean)
    dims = build_dimensions(staged, partitions)
    fact = materialize(build_fact(staged, dims), "fact_transaction")
    return Star(fact_transaction=fact, **dims), staged
