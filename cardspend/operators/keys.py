"""Dense surrogate keys 1..N in a stated total order, without a global sort
in one task.

A window ``row_number()`` with no partitioning runs in a single task, which
cannot hold a fact table. Instead the rows are range-partitioned on the
order and sorted inside each partition; ``monotonically_increasing_id``
then encodes (partition index, position in partition). After the frame is
materialised, a per-partition row count (one row per partition, a bounded
table) gives each partition's offset, and the key is offset + position + 1.
Every step is distributed; only the offset table is broadcast, and its size
is the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardspend.session import materialize

ORDER_ID = "_order_id"
_POSITION_BITS = 33


def default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def range_ordered(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order``, with an order id that
    increases along the total order, materialised so the ids are fixed."""
    n = partitions or default_partitions(df)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(ORDER_ID, F.monotonically_increasing_id())
    )
    return materialize(ranged)


def dense_from_order_id(ranged: DataFrame, name: str, counted: DataFrame | None = None) -> DataFrame:
    """Turn the order id of a ``range_ordered`` frame into a dense key.

    ``counted`` is a frame with the same order ids to count partitions on,
    when ``ranged`` was derived from it by row-preserving steps.
    """
    part = F.shiftright(F.col(ORDER_ID), _POSITION_BITS)
    position = F.col(ORDER_ID).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    source = ranged if counted is None else counted
    counts = source.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    keyed = ranged.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    return keyed.withColumn(name, (F.col("_offset") + position + 1).cast("bigint")).drop(
        "_part", "_offset", ORDER_ID
    )


def with_dense_key(
    df: DataFrame, order: list[Column], name: str, partitions: int | None = None
) -> DataFrame:
    """Add ``name`` numbering the rows 1..N densely in ``order``.

    ``order`` must be a total order (no two rows equal on it) for the
    numbering to be unique; ties are numbered in an arbitrary order.
    """
    return dense_from_order_id(range_ordered(df, order, partitions), name)


def exclusive_running_sum(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before each row in
    ``order`` (a total order), computed across range partitions.

    Within a partition a window runs over that partition's rows only; the
    partition totals (one row per partition) supply the offsets.
    """
    ranged = range_ordered(df, order)
    part = F.shiftright(F.col(ORDER_ID), _POSITION_BITS).alias("_part")
    ranged = ranged.withColumn("_part", part)
    totals = ranged.groupBy("_part").agg(F.sum(value).alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy(ORDER_ID).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    out = local.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + F.col("_local"))
    return out.drop("_part", "_offset", "_local", ORDER_ID)


# Most line numbers a numbering window holds at once; bounds the rows any
# single task numbers, however large one file is.
LINE_BLOCK = 4096


def with_dense_line_key(
    df: DataFrame,
    name: str,
    file_col: str = "source_file",
    line_col: str = "line_no",
    block: int = LINE_BLOCK,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Number rows densely from 1 in (file, line number) order.

    Rows are counted per (file, block of ``block`` line numbers); the
    running total of those counts in (file, block) order gives each block
    its offset, and a row number inside the block completes the key. The
    count table is about one row per file, the inner window holds at most
    ``block`` rows, and one large file spreads over many blocks and tasks.
    ``(file, line number)`` must be unique. ``counted`` is a frame with the
    same lines to count them on, when ``df`` was derived from it.
    """
    blk = F.floor(F.col(line_col) / F.lit(block)).cast("long")
    # Stored once: the size checks and the offsets all read this small table
    # instead of aggregating the lines again.
    counts = materialize(
        (df if counted is None else counted).groupBy(F.col(file_col).alias("_file"), blk.alias("_blk")).agg(F.count(F.lit(1)).alias("_rows")),
        "line_blocks",
    )
    offsets = exclusive_running_sum(counts, [F.col("_file").asc(), F.col("_blk").asc()], "_rows", "_start")
    tagged = df.withColumn("_file", F.col(file_col)).withColumn("_blk", blk)
    joined = tagged.join(offsets.select("_file", "_blk", "_start"), ["_file", "_blk"])
    inner = Window.partitionBy("_file", "_blk").orderBy(F.col(line_col).asc())
    return joined.withColumn(name, (F.col("_start") + F.row_number().over(inner)).cast("bigint")).drop(
        "_file", "_blk", "_start"
    )
