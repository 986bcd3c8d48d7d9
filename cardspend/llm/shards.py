"""Sharding of documents: equal counts, with linked documents kept together.

Documents with equal texts are linked. Each starts on a shard by a hash of its
id. In every round, the documents of a group see where most of their
neighbours are, among shards with room, and ask to move there; each shard takes groups up to
its quota. Documents without links move last and even out all counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardspend.llm.positions import with_position
from cardspend.session import materialize

ROUNDS = 4
#: Cells over which a shard's requests, or the documents left, are counted.
CELLS = 512


def _cell(*columns: str) -> Column:
    return F.pmod(F.xxhash64(F.lit("cell"), *columns), F.lit(CELLS))


def _before(*group: str) -> Window:
    window = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    return window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)


def propagate(members: DataFrame, quota: int, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """Shard of each group (``text_key``) that found one whole.

    ``members`` counts the documents of each group on each shard: text_key,
    shard, n. A group's documents all ask for the shard with most of them,
    weighted by the shard's free room; a shard takes requests in a fixed
    order until its quota is used. Groups that find no room try again with
    what room is left. The rest stay out of the result.
    """
    spark = members.sparkSession
    sizes = members.groupBy("text_key").agg(F.sum("n").alias("size"))
    settled: list[DataFrame] = []
    room = spark.range(shards).select(F.col("id").cast("int").alias("shard"), F.lit(quota).cast("long").alias("free"))
    for _ in range(rounds):
        free = F.broadcast(room.where("free > 0"))  # one row per shard
        asks = members.join(free, "shard").groupBy("text_key").agg(F.max_by("shard", F.struct(F.col("n") * F.col("free"), F.xxhash64("text_key", "shard"))).alias("shard"))
        asks = asks.join(sizes, "text_key").join(free, "shard").where("size <= free").withColumn("cell", _cell("text_key"))
        cells = asks.groupBy("shard", "cell").agg(F.sum("size").alias("asked"))
        cells = cells.withColumn("until", F.coalesce(F.sum("asked").over(_before("shard")), F.lit(0)) + F.col("asked"))
        taken = asks.join(F.broadcast(cells), ["shard", "cell"]).where("until <= free").select("text_key", "shard", "size")
        alone = Window.partitionBy("shard").orderBy(F.col("size").desc(), "text_key")
        if not cells.where("until <= asked").join(F.broadcast(room), "shard").where("until > free").isEmpty():
            # The first cell alone is too much for some shard: it takes its largest request.
            taken = asks.withColumn("_row", F.row_number().over(alone)).where("_row = 1").select("text_key", "shard", "size")
        taken = materialize(taken, "moves")
        settled.append(taken)
        used = taken.groupBy("shard").agg(F.sum("size").alias("used"))
        room = room.join(used, "shard", "left").select("shard", (F.col("free") - F.coalesce("used", F.lit(0))).alias("free"))
        room = spark.createDataFrame(room.collect(), "shard int, free long")
        left = members.join(taken, "text_key", "left_anti")
        # Neighbours of a group that was turned down look at every shard again.
        members = materialize(left.groupBy("text_key").agg(F.sum("n").alias("n")).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))), "members")
        if members.isEmpty():
            break
    return reduce(DataFrame.unionAll, settled).select("text_key", "shard")


def shard_documents(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Put all documents into ``shards`` shards whose counts differ by one at
    most, and groups of equal texts into one shard where it has room.

    Returns the id, size (bytes of the text plus 8), text_crc32, shard and
    slot (gapless from 0 in each shard). Null text counts as no bytes and is
    linked to nothing. A group too large for a shard fills several in turn.
    Ids are unique; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    key = F.when(F.col(text_column).isNotNull(), F.md5(text.cast("binary"))).otherwise(F.concat(F.lit("null "), F.col(id_column)))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), key.alias("text_key"))
    rows = materialize(rows, "sizes")
    total = rows.count()
    start = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    linked = rows.groupBy("text_key").agg(F.count(F.lit(1)).alias("links")).where("links > 1").select("text_key")
    members = rows.groupBy("text_key", start.alias("shard")).agg(F.count(F.lit(1)).alias("n")).join(linked, "text_key")
    moved = propagate(materialize(members, "members"), total // shards, shards)

    placed = rows.join(moved, "text_key", "left").join(linked.withColumn("linked", F.lit(True)), "text_key", "left")
    placed = materialize(placed, "placed")
    # Left documents in the order of groups, then single ones, fill what is free.
    counts = {r[0]: r[1] for r in placed.where("shard is not null").groupBy("shard").count().collect()}
    free = [total // shards + (s < total % shards) - counts.get(s, 0) for s in range(shards)]
    spare = sorted(range(shards), key=lambda s: (-free[s], s))
    until, edges = 0, []
    for s in spare:
        until += free[s]
        edges.append((s, until))
    rest = placed.where("shard is null").withColumn("cell", F.when(F.col("linked"), _cell("text_key")).otherwise(CELLS + _cell("doc_id")))
    rest = rest.drop("shard").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    cells = rest.groupBy("cell", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(F.lit(0)).orderBy("cell", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select("cell", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))  # CELLS * 128 rows at most
    inside = Window.partitionBy("cell", "part").orderBy("text_key", "doc_id")
    rest = rest.withColumn("row", F.row_number().over(inside) - 1).join(F.broadcast(starts), ["cell", "part"])
    place = F.col("first") + F.col("row")
    shard = reduce(lambda other, edge: F.when(place < edge[1], edge[0]).otherwise(other), reversed(edges), F.lit(None)).cast("int")
    columns = ["doc_id", "size", "text_crc32", "shard"]
    filled = placed.where("shard is not null").select(columns).unionAll(rest.withColumn("shard", shard).select(columns))
    return with_position(materialize(filled, "shards"), ["shard"], "doc_id", "slot").withColumnRenamed("doc_id", id_column)
