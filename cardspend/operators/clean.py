"""Cleaning: from all-string statement fields to the typed staging table.

Every step is a narrow projection of native expressions, so the whole
cleaning fuses with the scan into one code-generated stage and needs no
shuffle. Each step takes and returns a DataFrame and touches only its own
columns; ``clean_statement_lines`` applies them all in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardspend.functions.money import MONEY, RATE
from cardspend.functions.parse import (
    installment_sides,
    known_installment,
    normalized_amount,
    parse_amount_text,
    parse_day_first_date,
)
from cardspend.functions.text import CATEGORY_FALLBACK, HOLDER_FALLBACK, MERCHANT_FALLBACK, strip
from cardspend.sources.schema import CLEAN_COLUMNS


def parse_dates(df: DataFrame, col: str = "purchase_date") -> DataFrame:
    """Day-first date text to a date; invalid text gives null, the row stays."""
    return df.withColumn(col, parse_day_first_date(col))


def calendar_parts(df: DataFrame, col: str = "purchase_date") -> DataFrame:
    """Day, month, quarter, year and full English weekday name of a date."""
    d = F.col(col)
    return df.withColumns(
        {
            "day": F.dayofmonth(d),
            "month": F.month(d),
            "quarter": F.quarter(d),
            "year": F.year(d),
            # 'EEEE' is the full name; dayname() would abbreviate it.
            "weekday": F.date_format(d, "EEEE"),
        }
    )


def parse_amounts(df: DataFrame) -> DataFrame:
    """BRL, USD and rate text to exact decimals; unparseable becomes 0.

    The normalised text is computed once per field in its own projection,
    so the pattern test and the cast do not each strip it again.
    """
    scales = {"amount_brl": 2, "amount_usd": 2, "fx_rate": 6}
    staged = df.withColumns({f"_t_{c}": normalized_amount(c) for c in scales})
    parsed = staged.withColumns({c: parse_amount_text(F.col(f"_t_{c}"), s) for c, s in scales.items()})
    return parsed.drop(*[f"_t_{c}" for c in scales])


def clean_category(df: DataFrame, fallback: str = CATEGORY_FALLBACK) -> DataFrame:
    """Stripped category; null, '-' and blank become the fallback label."""
    t = strip("category_name")
    return df.withColumn(
        "category_name", F.when(t.isNull() | t.isin("-", ""), F.lit(fallback)).otherwise(t)
    )


def clean_merchant(df: DataFrame, fallback: str = MERCHANT_FALLBACK) -> DataFrame:
    """Stripped descriptor; null and '-' become the fallback label, while a
    whitespace-only descriptor becomes the empty string."""
    t = strip("merchant_name")
    return df.withColumn("merchant_name", F.when(t.isNull() | (t == "-"), F.lit(fallback)).otherwise(t))


def clean_holder(df: DataFrame, fallback: str = HOLDER_FALLBACK) -> DataFrame:
    """Stripped holder name; null becomes the fallback label."""
    return df.withColumn("holder_name", F.coalesce(strip("holder_name"), F.lit(fallback)))


def clean_card(df: DataFrame) -> DataFrame:
    """Card digits as stripped text, leading zeros kept; null stays null."""
    return df.withColumn("card_last4", strip("card_last4"))


def split_installments(df: DataFrame, col: str = "installment_text") -> DataFrame:
    """Installment number and count from the installment text, which is
    kept as it was."""
    # Each step is a projection of its own, so that no text is read twice.
    number, count = installment_sides(F.col("_t_installment"))
    staged = df.withColumn("_t_installment", strip(col)).withColumns({"_t_number": number, "_t_count": count})
    number, count = known_installment(F.col("_t_number"), F.col("_t_count"))
    parts = staged.withColumns({"installment_number": number, "installment_count": count})
    return parts.drop("_t_installment", "_t_number", "_t_count")


def clean_statement_lines(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All cleaning rules in one projection.

    ``raw`` holds the nine all-string fields plus ``source_file`` and
    ``line_no``; ``keep`` names extra lineage columns to carry along (such as
    the account or arrival time).
    """
    out = raw
    for step in (
        parse_dates,
        calendar_parts,
        parse_amounts,
        clean_category,
        clean_merchant,
        clean_holder,
        clean_card,
        split_installments,
    ):
        out = step(out)
    out = out.withColumns(
        {
            "amount_brl": F.col("amount_brl").cast(MONEY),
            "amount_usd": F.col("amount_usd").cast(MONEY),
            "fx_rate": F.col("fx_rate").cast(RATE),
            "day": F.col("day").cast("int"),
            "month": F.col("month").cast("int"),
            "quarter": F.col("quarter").cast("int"),
            "year": F.col("year").cast("int"),
        }
    )
    return out.select(*CLEAN_COLUMNS, *keep)
