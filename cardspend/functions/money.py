"""Exact money arithmetic.

Amounts are ``decimal(18,2)``. Sums stay exact decimals. Averages and
percentages are rounded half away from zero from integer cents, because a
decimal quotient in Spark keeps a limited number of places and a second
rounding of it can move a result that sits just below a half cent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
RATE = "decimal(18,6)"
_WIDE = "decimal(38,0)"


def to_cents(amount: Column) -> Column:
    """A decimal amount with two places as an integer number of cents."""
    return (amount * 100).cast(_WIDE)


def round_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale``
    places, computed in integers: ``sign * ((2|a|*10^s + |b|) div 2|b|)``.

    Both arguments must be integer valued (counts, or cents from
    ``to_cents``). A zero or null denominator gives null.
    """
    a = numerator.cast(_WIDE)
    b = denominator.cast(_WIDE)
    unit = F.lit(10**scale).cast(_WIDE)
    q = (F.lit(2).cast(_WIDE) * F.abs(a) * unit + F.abs(b)).cast(_WIDE)
    d = (F.lit(2).cast(_WIDE) * F.abs(b)).cast(_WIDE)
    # Exact integer division: subtract the remainder, then divide evenly.
    safe_d = F.when(d != 0, d)
    whole = ((q - q % safe_d) / safe_d).cast(_WIDE)
    signed = (F.signum(a) * F.signum(b)).cast(_WIDE) * whole
    result = (signed / unit).cast(f"decimal(18,{scale})")
    return F.when(b != 0, result)


def average_amount(total: Column, count: Column) -> Column:
    """Average ticket from an exact sum and a row count, to the cent."""
    return round_ratio(to_cents(total), count.cast(_WIDE) * 100, 2)


def percent_of(part: Column, whole: Column, scale: int = 2) -> Column:
    """``100 * part / whole`` for two money amounts, rounded to ``scale``."""
    return round_ratio(to_cents(part) * 100, to_cents(whole), scale)


def share_of(part: Column, whole: Column) -> Column:
    """Unrounded fraction ``part / whole`` as a double; null if either is null
    or the whole is zero."""
    return F.try_divide(part.cast("double"), whole.cast("double"))
