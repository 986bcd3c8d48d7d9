"""Continuous statement processing with Structured Streaming.

Two layers, each an exactly-once stream with its own checkpoint:

1. **Ingest**: landed lines (one row per delivered line, carrying its file's
   account, closing date, arrival time and header) are read as a file
   stream. Lines of files that are not statements, or whose header is bad,
   or whose field count does not match their header, are left out; repeats
   of one (source_file, line_no) are dropped however late they land; the rest are cleaned and appended to a
   Parquet table. The file sink's commit log makes the append exactly-once
   across restarts.
2. **Downstream**: streams that read the ingested table (already free of
   repeats) keep the monthly spend series, per-statement totals and
   foreign-currency alerts up to date. Each has a single stateful step.

No line is ever too late: files may land in any order, and a late line only
updates its old month or statement. What is known of earlier lines stays in a
state store on disk, so it grows with the lines but takes a bounded part of memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardspend.functions.money import MONEY, average_amount
from cardspend.operators.clean import clean_statement_lines
from cardspend.sources.landing import csv_field_count, file_name, header_names, separated_count
from cardspend.sources.schema import (
    KNOWN_HEADERS,
    RAW_FIELDS,
    STATEMENT_NAME_PREFIX,
    STATEMENT_NAME_SUFFIX,
)

LANDED_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(f, T.StringType()) for f in RAW_FIELDS]
    + [
        T.StructField("raw_line", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("closing_date", T.DateType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("header_text", T.StringType()),
    ]
)
LINEAGE = ("account_id", "closing_date", "received_at")

# Spark's default store holds all keys in the memory of the executors, once for
# each of the latest versions. Numbers of rows in the store are not needed.
STATE_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed lines under ``path`` as a stream of Parquet files."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def loadable_file(names_col: str = "header_text") -> F.Column:
    """A file named like a statement with an acceptable header.

    In a stream every line is asked, so the header is split only once: it is
    acceptable if it has as many different known names as it has parts."""
    name = file_name("source_file")
    good_name = name.startswith(STATEMENT_NAME_PREFIX) & name.endswith(STATEMENT_NAME_SUFFIX)
    known = F.array_intersect(header_names(names_col), F.array(*[F.lit(h) for h in KNOWN_HEADERS]))
    return good_name & (F.size(known) == separated_count(names_col))


def loadable_line(names_col: str = "header_text") -> F.Column:
    """A line of such a file with a field count matching its header."""
    return loadable_file(names_col) & (csv_field_count("raw_line") == separated_count(names_col))


def cleaned_lines(landed: DataFrame) -> DataFrame:
    """Kept and cleaned lines of a landed stream, each (file, line number) once.

    Files may land in any order and at any delay, so the numbers of all lines
    stay in the state store."""
    kept = landed.where(loadable_line()).select(
        "source_file",
        "line_no",
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in RAW_FIELDS],
        *LINEAGE,
    )
    return clean_statement_lines(kept.dropDuplicates(["source_file", "line_no"]), keep=LINEAGE)


def start_stream(spark: SparkSession, writer: DataStreamWriter, target: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start a stream that keeps its state on disk.

    A stream takes over the session's settings when it starts, so they are
    changed for that moment only; a store that the session names stays."""
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    added = {key: value for key, value in STATE_ON_DISK.items() if spark.conf.get(key, None) is None}
    for key, value in added.items():
        spark.conf.set(key, value)
    try:
        return writer.start(target)
    finally:
        for key in added:
            spark.conf.unset(key)


def start_ingest(landed: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append cleaned lines to the Parquet table at ``target``."""
    writer = (
        cleaned_lines(landed)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return start_stream(landed.sparkSession, writer, target, available_now)


INGESTED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("weekday", T.StringType()),
        T.StructField("holder_name", T.StringType()),
        T.StructField("card_last4", T.StringType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("amount_brl", T.DecimalType(18, 2)),
        T.StructField("amount_usd", T.DecimalType(18, 2)),
        T.StructField("fx_rate", T.DecimalType(18, 6)),
        T.StructField("installment_text", T.StringType()),
        T.StructField("installment_number", T.IntegerType()),
        T.StructField("installment_count", T.IntegerType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("closing_date", T.DateType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The ingested table as a stream; only committed files are read."""
    return spark.readStream.schema(INGESTED_SCHEMA).parquet(target)


def start_monthly_spend(ingested: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep purchase count and total per (year, month) of the purchase date.

    The series has one row per month, so each batch writes the whole
    current series as a new snapshot ``batch_id=<n>``; re-running a batch
    rewrites the same snapshot. Readers take the newest snapshot.
    """
    v = F.col("amount_brl")
    series = (
        ingested.where(v > 0)
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum(v).alias("total"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    writer = series.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return start_stream(ingested.sparkSession, writer, available_now=available_now)


def read_monthly_spend(spark: SparkSession, target: str) -> DataFrame:
    snapshots = spark.read.parquet(target)
    newest = snapshots.agg(F.max("batch_id")).scalar()
    latest = snapshots.where(F.col("batch_id") == newest)
    return latest.select(
        "year",
        "month",
        F.col("purchases").cast("bigint"),
        F.col("total").cast(MONEY),
        average_amount(F.col("total"), F.col("purchases")).alias("avg_ticket"),
    )


def start_foreign_alerts(ingested: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append one alert per line charged in US dollars."""
    alerts = ingested.where(F.col("amount_usd") > 0).select(
        "source_file",
        "line_no",
        "received_at",
        "holder_name",
        "merchant_name",
        "purchase_date",
        "amount_usd",
        "fx_rate",
        "amount_brl",
    )
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return start_stream(ingested.sparkSession, writer, target, available_now)


def start_statement_totals(ingested: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep line count, purchase and credit totals and balance per file.

    Updated files are appended to a change log ``batch_id=<n>`` per batch;
    the newest row of each file is its current figure. A file's
    figures stay in the state store, so lines may come at any time.
    """
    v = F.col("amount_brl")
    totals = (
        ingested.groupBy("source_file", "account_id", "closing_date", "received_at")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.when(v > 0, v)).alias("purchases_total"),
            F.sum(F.when(v < 0, v)).alias("credits_total"),
            F.sum(v).alias("balance"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return start_stream(ingested.sparkSession, writer, available_now=available_now)


def read_statement_totals(spark: SparkSession, target: str) -> DataFrame:
    log = spark.read.parquet(target)
    newest = log.groupBy("source_file").agg(F.max_by(F.struct(*[c for c in log.columns]), "batch_id").alias("r"))
    return newest.select(
        "source_file",
        F.col("r.account_id").alias("account_id"),
        F.col("r.closing_date").alias("closing_date"),
        F.col("r.lines").cast("bigint").alias("lines"),
        F.col("r.purchases_total").cast(MONEY).alias("purchases_total"),
        F.col("r.credits_total").cast(MONEY).alias("credits_total"),
        F.col("r.balance").cast(MONEY).alias("balance"),
    )
