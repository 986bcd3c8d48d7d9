"""Credits matched with the purchases that they reverse."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardspend.functions.money import MONEY

KEY = ("account_id", "card_last4", "merchant_name")
MATCHES = f"""source_file string, line_no int, credit_date date, credit_amount {MONEY},
    purchase_file string, purchase_line_no int, purchase_date date, purchase_amount {MONEY}"""


def refund_matches(lines: DataFrame) -> DataFrame:
    """One row per credit with the purchase that it reverses, if any.

    Credits choose in the order of date, file and line. Each takes the
    smallest purchase left that covers it, of the same card and merchant and
    not dated later; among equal ones the latest. No purchase is taken twice.

    Only purchases that some credit of their card and merchant could take are
    sorted. They are read in time order, so a task holds no more than the
    purchases still open for one card at one merchant. Lines without a date
    match nothing.
    """
    credit = lines.where("amount_brl < 0")
    wanted = credit.groupBy(*KEY).agg(F.max("purchase_date").alias("_last"), F.min(-F.col("amount_brl")).alias("_least"))
    same = [F.col(f"p.{k}").eqNullSafe(F.col(f"w.{k}")) for k in KEY]
    useful = (F.col("purchase_date") <= F.col("_last")) & (F.col("amount_brl") >= F.col("_least"))
    purchases = lines.where("amount_brl > 0").alias("p").join(wanted.alias("w"), same).where(useful).select("p.*")
    columns = [*KEY, "purchase_date", "source_file", "line_no", "amount_brl"]
    rows = credit.where("purchase_date is not null").select(*columns).unionByName(purchases.select(*columns))
    in_time = [*KEY, "purchase_date", F.col("amount_brl") < 0, "source_file", "line_no"]
    matched = rows.repartition(*KEY).sortWithinPartitions(*in_time).mapInArrow(_take_smallest, MATCHES)
    undated = credit.where("purchase_date is null").select("source_file", "line_no", F.col("amount_brl").alias("credit_amount"))
    return matched.unionByName(undated, allowMissingColumns=True)


def _take_smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match the credits of rows that are sorted by card, merchant and time,
    purchases of a day before its credits."""
    group, left, amount_of = None, [], itemgetter(0)
    schema = None
    for batch in batches:
        found = []
        for *key, date, file, line, amount in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != group:
                group, left = key, []
            if amount > 0:
                insort(left, (amount, date, file, line))
                continue
            taken = (None,) * 4
            at = bisect_left(left, -amount, key=amount_of)
            if at < len(left):
                taken = left.pop(bisect_right(left, left[at][0], key=amount_of) - 1)
            found.append((file, line, date, amount, taken[2], taken[3], taken[1], taken[0]))
        if schema is None:
            file, line, date, amount = (batch.schema.field(c).type for c in ("source_file", "line_no", "purchase_date", "amount_brl"))
            names = ("source_file", "line_no", "credit_date", "credit_amount", "purchase_file", "purchase_line_no", "purchase_date", "purchase_amount")
            schema = pa.schema(list(zip(names, (file, line, date, amount) * 2, strict=True)))
        columns = zip(*found, strict=True) if found else [[]] * len(schema)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)
