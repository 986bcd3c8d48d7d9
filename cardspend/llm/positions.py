"""Gapless positions within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_position(rows: DataFrame, group: list[str], id_column: str, name: str, cells: int = 256) -> DataFrame:
    """Number the rows of each group from 0 in column ``name``.

    A hash of the id spreads a group over ``cells`` cells. Cells are counted
    first, so each knows where it starts, and only a cell is ever sorted in
    one place: one group may hold any share of the rows. These starts go to
    all executors: the number of groups must be bounded. ``id_column`` is
    unique; ``rows`` should be stored, as it is read twice.
    """
    cell = F.pmod(F.xxhash64(id_column), F.lit(cells)).cast("int")
    rows = rows.withColumn("_cell", cell)
    before = Window.partitionBy(*group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*group, "_cell").agg(F.count(F.lit(1)).alias("_rows"))
    starts = starts.select(*group, "_cell", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*group, "_cell").orderBy(id_column)
    numbered = rows.withColumn("_row", F.row_number().over(inside) - 1)
    return numbered.join(F.broadcast(starts), [*group, "_cell"]).withColumn(name, F.col("_start") + F.col("_row")).drop("_cell", "_row", "_start")
