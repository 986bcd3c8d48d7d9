"""Merchants related through the cards that they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardspend.operators.timelines import CARD
from cardspend.session import materialize

# Steps after which a score differs from its limit by less than 1e-13.
STEPS = 20


def nth_merchant(lines: DataFrame, n: int) -> str | None:
    """The merchant with the n-th largest purchase total, the last if there are fewer."""
    totals = lines.where("amount_brl > 0 and card_last4 is not null").groupBy("merchant_name").agg(F.sum("amount_brl").alias("s"))
    largest = totals.orderBy(F.desc("s"), "merchant_name").limit(n).collect()
    return largest[-1].merchant_name if largest else None


def one_step(links: DataFrame, scores: DataFrame) -> DataFrame:
    """Where the walk is a step after ``scores`` (merchant_name, x): the
    merchants that it reaches, with ``walked``. ``links`` are dealt and sorted
    by card."""
    at_card = F.sum(F.col("x") * F.col("out")).over(Window.partitionBy(*CARD))
    known = links.join(scores.select("merchant_name", "x"), "merchant_name", "left").withColumn("at_card", at_card)
    return known.where("at_card is not null").groupBy("merchant_name").agg(F.sum(F.col("at_card") * F.col("back")).alias("walked"))


def merchant_affinity(lines: DataFrame, merchant: str | None) -> DataFrame:
    """Which merchants the customers of ``merchant`` favour.

    A walk goes from a merchant to a card by one of its purchases, from there
    to a merchant by one of the card's, and back to the start with every
    second step on average. ``score`` is the share of steps that end at a
    merchant, ``affinity`` its share relative to its purchases.

    The scores solve x = start / 2 + walk(x) / 2. As going there and back is
    symmetric apart from the sizes, the parts of walk(x) / 2 lie between 0 and
    1/2, and the Chebyshev iteration gains a digit in 1.3 steps. It also goes
    on until no further merchant is reached. The purchases of a card stay
    together through all steps, so that a step moves scores only, not purchases.
    """
    bought = lines.where("amount_brl > 0 and card_last4 is not null").groupBy(*CARD, "merchant_name").agg(F.count(F.lit(1)).alias("n"))
    bought = materialize(bought, "bought")
    sizes = materialize(bought.groupBy("merchant_name").agg(F.sum("n").alias("purchases")), "merchant_sizes")
    cards = bought.groupBy(*CARD).agg(F.sum("n").alias("of_card"))
    links = bought.join(cards, [*CARD]).join(sizes, "merchant_name")
    out, back = F.col("n") / F.col("purchases"), F.col("n") / F.col("of_card")
    links = links.select(*CARD, "merchant_name", out.alias("out"), back.alias("back"))
    links = links.repartition(*CARD).sortWithinPartitions(*CARD).persist()

    start = (F.col("merchant_name") == F.lit(merchant)).cast("double")
    now = materialize(sizes.where(F.col("merchant_name") == F.lit(merchant)).select("merchant_name", F.lit(0.0).alias("x"), F.lit(0.0).alias("before")), "scores")
    reached, weight, step = now.count(), 1.0, 0
    while reached:
        walked = one_step(links, now)
        x, before = F.coalesce("x", F.lit(0.0)), F.coalesce("before", F.lit(0.0))
        gained = (start + F.col("walked")) / 2 - x
        after = weight * (gained * 4 / 3 + x - before) + before
        now = materialize(walked.join(now, "merchant_name", "left").select("merchant_name", after.alias("x"), x.alias("before")), "scores")
        step, known, reached = step + 1, reached, now.count()
        if step >= STEPS and reached == known:
            break
        weight = 1 / (1 - weight / 36) if step > 1 else 18 / 17
    links.unpersist()
    others = F.col("merchant_name") != F.lit(merchant)
    found = now.join(sizes, "merchant_name")
    whole = found.where(others).agg(F.sum("x").alias("all_x"), F.sum("purchases").alias("all_purchases"))
    affinity = (F.col("x") / F.col("all_x")) / (F.col("purchases") / F.col("all_purchases"))
    return found.join(F.broadcast(whole)).select("merchant_name", "purchases", F.col("x").alias("score"), F.when(others, affinity).alias("affinity"))
