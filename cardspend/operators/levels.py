"""Lasting changes of a holder's spending."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardspend.operators.identity import name_node
from cardspend.operators.statements import winning_files

LEAST_VALUES = 3


def level_starts(values: np.ndarray, least: int = LEAST_VALUES) -> list[int]:
    """Where new levels begin when ``values`` are divided at the least cost.

    A level costs the squared distances of its values from their mean and,
    after the first, a fee of the values' usual variation times 2 ln of their
    number. Of equal divisions, the one with fewer levels counts, then the one
    that changes earlier. The best division of the rest is worked out from
    the end on, for every place where a level may begin.
    """
    n = len(values)
    if n < 2 * least:
        return []
    x = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(y)]) for y in (x, x * x))
    fee = np.mean(np.diff(x) ** 2) * np.log(n)
    equal = 1e-12 * squares[-1]
    cost, levels, end = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = -fee
    for i in range(n - least, -1, -1):
        stop = np.arange(i + least, n + 1)
        spread = squares[stop] - squares[i] - (sums[stop] - sums[i]) ** 2 / (stop - i)
        total = spread + fee + cost[stop]
        close = np.flatnonzero(total <= total.min() + equal)
        best = close[np.argmin(levels[stop[close]])]
        cost[i], levels[i], end[i] = total[best], levels[stop[best]] + 1, stop[best]
    starts, at = [], end[0]
    while at < n:
        starts.append(int(at))
        at = end[at]
    return starts


def level_changes(series: pd.Series) -> pd.Series:
    """For each array of values, the places of its changes with the mean
    levels before and after."""

    def of(values: np.ndarray) -> list[dict]:
        edges = [0, *level_starts(values), len(values)]
        means = [float(values[a:b].mean()) for a, b in zip(edges, edges[1:])]
        return [{"at": at, "level_before": a, "level_after": b} for at, a, b in zip(edges[1:], means, means[1:])]

    return series.map(of)


def spend_change_points(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The statements from which a holder's spending stays on another level.

    ``lines`` are the current lines, ``files`` the classified files. A holder
    has one value per statement of the account, zero if it shows none of
    their purchases, from the first to the last one that shows some.
    """
    who = ["account_id", "holder_name"]
    spent = lines.where("amount_brl > 0").withColumn("holder_name", name_node()).where("holder_name is not null")
    spent = spent.groupBy(*who, "closing_date").agg(F.sum("amount_brl").cast("double").alias("s"))
    holders = spent.groupBy(*who).agg(
        F.map_from_entries(F.collect_list(F.struct("closing_date", "s"))).alias("spent"),
        F.min("closing_date").alias("first"),
        F.max("closing_date").alias("last"),
    )
    bills = winning_files(files).groupBy("account_id").agg(F.sort_array(F.collect_list("closing_date")).alias("bills"))
    series = holders.join(bills, "account_id").withColumn("bills", F.filter("bills", lambda d: d.between(F.col("first"), F.col("last"))))
    values = F.transform("bills", lambda d: F.coalesce(F.try_element_at("spent", d), F.lit(0.0)))
    changes = F.pandas_udf(level_changes, "array<struct<at: int, level_before: double, level_after: double>>")
    found = series.select(*who, "bills", F.explode(changes(values)).alias("c"))
    return found.select(*who, F.get("bills", F.col("c.at")).alias("closing_date"), "c.level_before", "c.level_after")
