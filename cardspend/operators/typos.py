"""Merchants whose names are only a typing error or two apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardspend.operators.keys import default_partitions
from cardspend.session import materialize

# Shorter names resemble each other by chance.
LEAST_LENGTH = 8
# A name has about half the square of its number of runs in keys up to here, 15
# beyond. A run is a character as often as it is repeated in a row.
LONG = 60


def _left_out(text: Column, first: Column) -> Column:
    """``text`` without one character, for each position from ``first`` on,
    with that position. Of a run only one character is left out: the others
    would leave the same text."""
    places = F.when(first <= F.length(text), F.sequence(first, F.length(text))).otherwise(F.array().cast("array<int>"))
    places = F.filter(places, lambda i: (i == first) | (F.substring(text, i, 1) != F.substring(text, i - 1, 1)))
    return F.transform(places, lambda i: F.struct(F.concat(F.substring(text, 1, i - 1), F.substring(text, i + 1, F.length(text))).alias("text"), i.alias("i")))


def _shortened(name: Column) -> Column:
    """The name and all that is left of it without one or two characters. Two
    names at most two edits apart have one of these in common."""
    one = _left_out(name, F.lit(1))
    two = F.flatten(F.transform(one, lambda x: _left_out(x["text"], x["i"])))
    return F.concat(F.array(name), F.transform(F.concat(one, two), lambda x: x["text"]))


def _thirds(name: Column) -> Column:
    """Thirds of the name, marked with their place. Two edits leave one third
    as it was, moved by a character at most.

    The shorter of two names is up to two characters shorter; each name is
    therefore cut as if it had its own length, one less and two less."""
    keys = []
    for less in range(3):
        size = F.length(name) - less
        third = F.floor(size / 3).cast("int")
        pieces = [("start", F.lit(1), third), ("end", F.length(name) - third + 1, third)]
        pieces += [("middle", third + 1 + shift, size - 2 * third - 2) for shift in range(3)]
        keys += [F.concat_ws("\n", F.lit(place), size, F.substring(name, start, length)) for place, start, length in pieces]
    return F.array(*keys)


def name_keys(names: DataFrame, column: str, least_length: int = LEAST_LENGTH) -> DataFrame:
    """What each name has in common with those at most two edits apart, as
    columns name and key.

    Names padded to a great length, say with zeros, have few runs. They get the
    keys of short names, since a third of the name would be the same in all."""
    name = F.col(column)
    runs = F.length(F.regexp_replace(name, r"(?s)(.)\1++", "$1"))
    sized = names.where(F.length(name) >= least_length).select(name.alias("name"), runs.alias("runs"))
    # Few bytes of names make much work, so they are dealt over tasks by number.
    sized = sized.repartition(default_partitions(names), "name")
    short = sized.where(F.col("runs") <= LONG).select("name", _shortened(F.col("name")).alias("keys"))
    # An edit adds or takes two runs at most. Names around the limit have both
    # kinds of keys, so each pair shares one.
    long = sized.where(F.col("runs") > LONG - 4).select("name", _thirds(F.col("name")).alias("keys"))
    hashed = F.array_distinct(F.transform("keys", lambda key: F.xxhash64(key)))
    return short.unionByName(long).select("name", F.explode(hashed).alias("key"))


def similar_names(names: DataFrame, column: str, least_length: int = LEAST_LENGTH) -> DataFrame:
    """Pairs of different names at most two edits apart, as columns a, b (the
    greater) and edits. ``names`` has each name once.

    An edit inserts, deletes or replaces a character. Names meet through what
    they have in common after two edits, so no name is compared with all.
    """
    keys = materialize(name_keys(names, column, least_length), "name_keys")
    met = keys.select("key", F.col("name").alias("a")).join(keys.select("key", F.col("name").alias("b")), "key").where("a < b")
    # Most names that meet are no pair, so they are compared before pairs are made distinct.
    return met.select("a", "b", F.levenshtein("a", "b", 2).alias("edits")).where("edits between 1 and 2").distinct()


def merchant_typos(merchants: DataFrame) -> DataFrame:
    """Pairs of merchants with similar names and their numbers of purchases.

    ``merchants`` has the columns merchant and purchases."""
    merchants = materialize(merchants.select("merchant", "purchases"), "merchants")
    found = similar_names(merchants, "merchant")
    for side in "ab":
        of = merchants.select(F.col("merchant").alias(side), F.col("purchases").alias(f"purchases_{side}"))
        found = found.join(of, side)
    return found.select(F.col("a").alias("merchant_a"), F.col("b").alias("merchant_b"), "edits", "purchases_a", "purchases_b")
