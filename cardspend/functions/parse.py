"""Parsing expressions for the text fields of a statement line.

Spark 4 runs with ANSI mode on, where ``to_date`` or ``cast`` raise on bad
input. Statements are dirty by nature, so every parser here uses the
``try_`` family or guards with a pattern first, and bad text turns into
null (dates, installments) or zero (amounts) instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardspend.functions.text import UNICODE_WHITESPACE, col_of, strip

# Day-first date with a one- or two-digit day and month and a four-digit year.
DAY_FIRST_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Optional sign, digits, optional fraction; the only accepted amount shape
# once commas have become dots.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
SIGNED_INTEGER = r"^[+-]?[0-9]+$"
# Spellings that mean a single payment, compared in lower case.
SINGLE_PAYMENT_WORDS = ("única", "unica", "")
USUAL_SINGLE_PAYMENT = "Única"
_WS = "[" + "".join(f"\\x{{{ord(ch):04x}}}" for ch in UNICODE_WHITESPACE) + "]*"
# Installment text after stripping: a signed integer, one slash, a signed
# integer, with optional white space around the slash.
INSTALLMENT_PATTERN = "^([+-]?[0-9]+)" + _WS + "/" + _WS + "([+-]?[0-9]+)$"


def parse_day_first_date(c: Column | str) -> Column:
    """Text ``d/M/yyyy`` to a date; anything else, including impossible
    calendar dates such as 31/02, gives null."""
    c = col_of(c)
    return F.when(c.rlike(DAY_FIRST_DATE), F.try_to_date(c, "d/M/yyyy"))


def parse_amount(c: Column | str, scale: int = 2, precision: int = 18) -> Column:
    """Money or rate text to an exact decimal.

    Strips, turns every comma into a dot, and accepts only a plain signed
    decimal; the cast rounds half away from zero to ``scale`` places.
    Anything else, null included, becomes 0. ``parse_amount_text`` does the
    same from an already normalised text.
    """
    return parse_amount_text(normalized_amount(c), scale, precision)


def normalized_amount(c: Column | str) -> Column:
    """Amount text stripped, with every comma turned into a dot."""
    return F.replace(strip(c), F.lit(","), F.lit("."))


def parse_amount_text(t: Column, scale: int = 2, precision: int = 18) -> Column:
    dec = f"decimal({precision},{scale})"
    # Most rates and dollar amounts are a bare 0, which needs no reading.
    parsed = F.when((t != "0") & t.rlike(PLAIN_DECIMAL), t.try_cast(dec))
    return F.coalesce(parsed, F.lit(0).cast(dec))


def installment_parts(c: Column | str) -> tuple[Column, Column]:
    """Installment text to (number, count).

    Single-payment words and blank text give (1, 1); ``n/total`` with one
    slash and signed integers on both sides gives the two numbers with no
    range check; anything else, and null, gives (null, null).
    """
    number, count = installment_sides(strip(c))
    return known_installment(number, count)


def installment_sides(t: Column) -> tuple[Column, Column]:
    """What stands before and after the slash of stripped installment text, each
    read on its own; 1 and 1 for a single payment."""
    # Most lines are single payments in the usual spelling, so that is asked
    # first. try_cast is slow on text that fails (it handles a raised error per
    # row), so it only ever sees text that matched the pattern.
    single = t.isin(USUAL_SINGLE_PAYMENT, "") | F.lower(t).isin(*SINGLE_PAYMENT_WORDS)

    def side(position: int) -> Column:
        number = strip(F.substring_index(t, "/", position)).try_cast("int")
        return F.when(single, F.lit(1)).when(t.rlike(INSTALLMENT_PATTERN), number)

    return side(1), side(-1)


def known_installment(number: Column, count: Column) -> tuple[Column, Column]:
    """Number and count where both could be read, else null for both."""
    return F.when(count.isNotNull(), number), F.when(number.isNotNull(), count)
