"""The dashboard measures as aggregate columns.

Each function returns an aggregate ``Column`` that works under any
``groupBy`` and any filter, which is how a BI measure behaves: the grouping
and the slicers come from the caller, the sign rule comes from the measure.
A purchase is a row with a positive BRL amount, a credit one with a negative
amount; zero rows are neither. Over no qualifying rows every measure is
null, including the count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardspend.functions.money import MONEY

AMOUNT = "amount_brl"


def _amount(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_purchase(amount: str | Column = AMOUNT) -> Column:
    return _amount(amount) > 0


def is_credit(amount: str | Column = AMOUNT) -> Column:
    return _amount(amount) < 0


def total_spend(amount: str | Column = AMOUNT) -> Column:
    """Sum of purchases, exact; null when there are none."""
    v = _amount(amount)
    return F.sum(F.when(v > 0, v)).cast(MONEY)


def purchase_count(amount: str | Column = AMOUNT) -> Column:
    """Number of purchases; null, not 0, when there are none."""
    return F.nullif(F.count_if(_amount(amount) > 0), F.lit(0)).cast("bigint")


def avg_ticket(amount: str | Column = AMOUNT) -> Column:
    """Total spend over purchase count as an unrounded double."""
    v = _amount(amount)
    return F.try_divide(F.sum(F.when(v > 0, v)).cast("double"), F.count_if(v > 0).cast("double"))


def refund_total(amount: str | Column = AMOUNT) -> Column:
    """Sum of credits, kept negative; null when there are none."""
    v = _amount(amount)
    return F.sum(F.when(v < 0, v)).cast(MONEY)


# The measures by name, for callers that choose them at run time.
BASE_MEASURES = {
    "total_spend": total_spend,
    "purchase_count": purchase_count,
    "avg_ticket": avg_ticket,
    "refund_total": refund_total,
}
