"""Statement-level analyses: bill totals, corrected statements, late
deliveries and installment plans.

All of these work per file or per statement (account and closing date).
File-level tables are about 1/160 of the line count; line-level work is
aggregated map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardspend.functions.money import MONEY
from cardspend.functions.text import strip
from cardspend.operators.keys import exclusive_running_sum
from cardspend.operators.quality import with_registered_card
from cardspend.sources.landing import rejection
from cardspend.sources.schema import LOADABLE_STATUSES, RAW_FIELDS

STATEMENT = ("account_id", "closing_date")


def loadable(files: DataFrame) -> DataFrame:
    """The loadable rows of a file classification."""
    return files.where(F.col("status").isin(*LOADABLE_STATUSES))


def statement_totals(files: DataFrame, clean: DataFrame) -> DataFrame:
    """Per loadable file: kept lines, purchase total, credit total and
    balance, as the bill shows. A sum over no rows is null."""
    v = F.col("amount_brl")
    per_file = clean.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(v > 0, v)).alias("purchases_total"),
        F.sum(F.when(v < 0, v)).alias("credits_total"),
        F.sum(v).alias("balance"),
    )
    base = loadable(files).select("source_file", "account_id", "closing_date")
    out = base.join(per_file, "source_file", "left")
    return out.select(
        "source_file",
        "account_id",
        "closing_date",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("lines"),
        F.col("purchases_total").cast(MONEY),
        F.col("credits_total").cast(MONEY),
        F.col("balance").cast(MONEY),
    )


def winning_files(files: DataFrame) -> DataFrame:
    """Per statement, the loadable file that supersedes the others: latest
    ``received_at``, ties to the greater ``source_file``.

    A ``max`` over a struct is an ordinary aggregate, so it combines
    map-side and needs no window over a statement's files.
    """
    best = F.max(F.struct("received_at", "source_file")).alias("best")
    return (
        loadable(files)
        .groupBy(*STATEMENT)
        .agg(best)
        .select(*STATEMENT, F.col("best.source_file").alias("source_file"))
    )


def merged_view(files_seen: DataFrame, lines: DataFrame) -> DataFrame:
    """The current merged fact: each statement keeps only the lines of its
    latest received file (ties to the greater name), even when that file
    has no lines. ``lines`` may hold lines appended more than once."""
    winners = (
        files_seen.groupBy(*STATEMENT)
        .agg(F.max(F.struct("received_at", "source_file")).alias("best"))
        .select(*STATEMENT, F.col("best.source_file").alias("source_file"))
    )
    unique = lines.dropDuplicates(["source_file", "line_no"])
    return unique.join(winners, [*STATEMENT, "source_file"], "left_semi")


def merge_restatements(
    current: tuple[DataFrame, DataFrame] | None, arriving_files: DataFrame, arriving_lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert corrected statements.

    The state is (files seen, lines received). Files carry ``account_id``,
    ``closing_date``, ``received_at`` and ``source_file``; lines carry the
    same keys and their cleaned fields. Merging appends the arriving lines
    and files; ``merged_view`` of the state keeps, per statement, only the
    lines of its latest file, so lines of superseded files drop out without
    rewriting the lines already stored. The view depends only on the set of
    files seen, so merging files again, or in another order, changes
    nothing.
    """
    keys = [*STATEMENT, "received_at", "source_file"]
    files = arriving_files.select(*keys)
    lines = arriving_lines
    if current is not None:
        files = current[0].unionByName(files)
        lines = current[1].unionByName(lines)
    return files.distinct(), lines


def restatement_diff(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Lines added and removed between consecutive files of one statement.

    Files of a statement are ordered by arrival (then name) and each is
    compared with the one before it. Lines compare by their nine raw fields
    as multisets; ``delta`` is the count in the new file minus the count in
    the old one, and only non-zero differences are listed. Only lines of
    corrected statements are read on, in one signed aggregation.
    """
    order = Window.partitionBy(*STATEMENT).orderBy("received_at", "source_file")
    pairs = (
        loadable(files)
        .select(*STATEMENT, "received_at", "source_file")
        .withColumn("old_file", F.lag("source_file").over(order))
        .where(F.col("old_file").isNotNull())
        .select(*STATEMENT, "old_file", F.col("source_file").alias("new_file"))
    )
    # A file is the new one of its own pair and the old one of the next.
    sides = F.explode(F.array(
        F.struct(F.col("new_file").alias("source_file"), F.lit(1).alias("sign")),
        F.struct(F.col("old_file").alias("source_file"), F.lit(-1).alias("sign")),
    ))
    corrected = pairs.select("*", sides.alias("side")).select(*STATEMENT, "old_file", "new_file", "side.*")
    diff = (
        raw.select("source_file", *RAW_FIELDS)
        .join(corrected, "source_file")
        .groupBy(*STATEMENT, "old_file", "new_file", *RAW_FIELDS)
        .agg(F.sum("sign").cast("bigint").alias("delta"))
    )
    return diff.where(F.col("delta") != 0)


# Bits of a day number counted from year 1, up to year 9999.
_DAY_BITS = 22
_EPOCH_DAY = 719_162


def out_of_order_files(files: DataFrame) -> DataFrame:
    """Files that landed after a later-closing file of the same account.

    ``overtaken`` counts the files of the account with a later closing date
    received earlier. The count is a two-dimensional dominance count; it is
    computed without pairing files: each file's closing day is placed in
    one dyadic day range per level, each file asks the ranges that exactly
    cover the days after its own closing day, and a running count over
    arrival order within each (account, level, range) tells how many of the
    range's files arrived first. Rows grow as n * 22, never n * n.
    """
    base = files.select(
        "source_file",
        "account_id",
        "closing_date",
        "received_at",
        (F.unix_date("closing_date") + _EPOCH_DAY).alias("_day"),
    )
    levels = F.explode(F.sequence(F.lit(0), F.lit(_DAY_BITS - 1))).alias("_level")
    leveled = base.select("*", levels)
    node = F.expr("shiftright(_day, _level)")
    points = leveled.select(
        "account_id",
        "_level",
        node.alias("_node"),
        "received_at",
        F.lit(1).alias("_is_point"),
        F.lit(None).cast("string").alias("_query_file"),
    )
    # The days after d split into the level-L ranges right of d's own range
    # at every level where d's bit L is 0.
    asks = leveled.where(node.bitwiseAND(F.lit(1)) == 0).select(
        "account_id",
        "_level",
        (node + 1).alias("_node"),
        "received_at",
        F.lit(0).alias("_is_point"),
        F.col("source_file").alias("_query_file"),
    )
    # Queries sort before points received at the same instant, so only
    # strictly earlier arrivals count. A running count of points over the
    # global order (account, level, range, arrival) minus the count where the
    # range begins gives, for each query, the range's earlier arrivals; the
    # running count is computed across range partitions, so no task holds a
    # whole account however many files it has.
    rows = points.unionByName(asks)
    order = [F.col(c).asc() for c in ("account_id", "_level", "_node", "received_at", "_is_point")]
    summed = exclusive_running_sum(rows, order, "_is_point", "_run")
    starts = summed.groupBy("account_id", "_level", "_node").agg(F.min("_run").alias("_start"))
    counted = (
        summed.where(F.col("_is_point") == 0)
        .join(starts, ["account_id", "_level", "_node"])
        .groupBy(F.col("_query_file").alias("source_file"))
        .agg(F.sum(F.col("_run") - F.col("_start")).cast("bigint").alias("overtaken"))
    )
    out = base.join(counted, "source_file", "inner").where(F.col("overtaken") > 0)
    return out.select(
        "source_file",
        "account_id",
        "closing_date",
        "received_at",
        "overtaken",
        F.datediff(F.to_date("received_at"), F.col("closing_date")).cast("int").alias("lag_days"),
    )


CHAIN = (
    "account_id",
    "holder_name",
    "card_last4",
    "merchant_name",
    "purchase_date",
    "installment_count",
    "amount_brl",
)


def installment_lines(clean: DataFrame) -> DataFrame:
    """The dated lines that are one of several installments."""
    n, total = F.col("installment_number"), F.col("installment_count")
    return clean.where(F.col("purchase_date").isNotNull() & (total >= 2) & (n >= 1) & (n <= total))


def installment_chains(clean: DataFrame) -> DataFrame:
    """Installment plans linked across statements.

    A chain is one purchase paid in installments: the same account, holder,
    card, merchant, purchase date, installment count and amount. Each chain
    reports which installment numbers were seen and whether all were.
    """
    agg = installment_lines(clean).groupBy(*CHAIN).agg(
        F.count_distinct("installment_number").cast("bigint").alias("seen"),
        F.min("installment_number").cast("int").alias("first_seen"),
        F.max("installment_number").cast("int").alias("last_seen"),
    )
    return agg.withColumn("complete", F.col("seen") == F.col("installment_count"))


def latest_statement_files(files: DataFrame) -> DataFrame:
    """Each account's latest loadable file: greatest closing date, then
    latest arrival, then greater name."""
    best = F.max(F.struct("closing_date", "received_at", "source_file")).alias("best")
    return (
        loadable(files)
        .groupBy("account_id")
        .agg(best)
        .select(
            "account_id",
            F.col("best.closing_date").alias("closing_date"),
            F.col("best.source_file").alias("source_file"),
        )
    )


def installment_commitments(files: DataFrame, clean: DataFrame) -> DataFrame:
    """Installments still to be billed after each account's latest
    statement, with the amount already committed."""
    latest = latest_statement_files(files)
    n, total, v = F.col("installment_number"), F.col("installment_count"), F.col("amount_brl")
    open_lines = clean.where((v > 0) & (n >= 1) & (n < total)).select(
        "source_file", (total - n).alias("_left"), v
    )
    per_file = open_lines.join(latest.select("source_file"), "source_file", "left_semi")
    agg = per_file.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("open_purchases"),
        F.sum("_left").alias("remaining_installments"),
        F.sum(F.col("_left") * v).alias("committed_amount"),
    )
    out = latest.join(agg, "source_file", "left")
    return out.select(
        "account_id",
        "closing_date",
        F.coalesce("open_purchases", F.lit(0)).cast("bigint").alias("open_purchases"),
        F.coalesce("remaining_installments", F.lit(0)).cast("bigint").alias("remaining_installments"),
        F.coalesce("committed_amount", F.lit(0)).cast(MONEY).alias("committed_amount"),
    )


def account_ledger(files: DataFrame, clean: DataFrame) -> DataFrame:
    """Running balance of each account across its statements.

    A corrected statement counts once, with the lines of its winning file.
    Each statement opens with the closing balance of the one before it, the
    first with zero. Lines are summed per file first, so the running sum sees
    one row per statement.
    """
    v, zero = F.col("amount_brl"), F.lit(0)
    totals = clean.groupBy("source_file").agg(F.sum(F.greatest(v, zero)).alias("p"), F.sum(F.least(v, zero)).alias("c"))
    bills = winning_files(files).join(totals, "source_file", "left").select(
        *STATEMENT, F.coalesce("p", zero).cast(MONEY).alias("purchases_total"), F.coalesce("c", zero).cast(MONEY).alias("credits_total")
    )
    upto = Window.partitionBy("account_id").orderBy("closing_date")
    closing = F.sum(F.col("purchases_total") + F.col("credits_total")).over(upto)
    out = bills.withColumn("closing_balance", closing.cast(MONEY))
    opening = F.col("closing_balance") - F.col("purchases_total") - F.col("credits_total")
    return out.select(*STATEMENT, opening.cast(MONEY).alias("opening_balance"), "purchases_total", "credits_total", "closing_balance")


def bill_split(lines: DataFrame, cards: DataFrame) -> DataFrame:
    """Each statement split among the registered holders of its cards.

    ``lines`` are the current lines. Their card decides, whatever name they
    carry; lines of unregistered cards form the part of nobody (null). The
    registry is asked once for all lines of a card and day.
    """
    v = F.col("amount_brl")
    sums = F.sum(F.when(v > 0, v)).alias("p"), F.sum(F.when(v < 0, v)).alias("c")
    by_card = with_registered_card(lines.groupBy(*STATEMENT, "card_last4", "purchase_date").agg(*sums), cards)
    by_card = by_card.groupBy(*STATEMENT, "card_id").agg(F.sum("p").alias("p"), F.sum("c").alias("c"))
    holders = by_card.join(cards.select("card_id", strip("holder_name").alias("holder_name")), "card_id", "left")
    purchases, credits = (F.coalesce(F.sum(x), F.lit(0)).cast(MONEY) for x in "pc")
    out = holders.groupBy(*STATEMENT, "holder_name").agg(
        F.count("card_id").alias("cards"), purchases.alias("purchases_total"), credits.alias("credits_total")
    )
    return out.withColumn("balance", (F.col("purchases_total") + F.col("credits_total")).cast(MONEY))


def installment_schedule(clean: DataFrame) -> DataFrame:
    """Every installment still open with the month in which it is expected.

    The installments after a chain's last seen one follow month by month on
    the latest statement that shows that one.
    """
    last = F.max(F.struct("installment_number", "closing_date")).alias("last")
    chains = installment_lines(clean).groupBy(*CHAIN).agg(last).where("last.installment_number < installment_count")
    numbers = F.explode(F.sequence(F.col("last.installment_number") + 1, F.col("installment_count")))
    out = chains.withColumn("installment_number", numbers)
    closed = F.col("last.closing_date")
    month = F.year(closed) * 12 + F.month(closed) - 1 + F.col("installment_number") - F.col("last.installment_number")
    return out.select(
        *CHAIN,
        F.col("installment_number").cast("int"),
        F.floor(month / 12).cast("int").alias("billing_year"),
        (month % 12 + 1).cast("int").alias("billing_month"),
    )


def statement_gaps(files: DataFrame) -> DataFrame:
    """Months between an account's first and last statement in which no file
    of it that can be loaded closes, with the number of rejected files."""
    month = F.year("closing_date") * 12 + F.month("closing_date") - 1
    months = files.groupBy("account_id", month.alias("m")).agg(
        F.count_if(rejection().isNull()).alias("good"), F.count(F.lit(1)).alias("rejected_files")
    )
    span = months.groupBy("account_id").agg(F.min("m").alias("first"), F.max("m").alias("last"))
    every = span.select("account_id", F.explode(F.sequence("first", "last")).alias("m"))
    gaps = every.join(months, ["account_id", "m"], "left").where("good is null or good = 0")
    return gaps.select(
        "account_id",
        F.floor(F.col("m") / 12).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        F.coalesce("rejected_files", F.lit(0)).cast("bigint").alias("rejected_files"),
    )
