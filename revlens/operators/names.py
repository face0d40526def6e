"""Likely banks for misspelt bank names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import collapse_whitespace


def _folded(name: Column) -> Column:
    return collapse_whitespace(F.lower(name))


def _pieces(length: Column, max_distance: int) -> Column:
    """A text of this length cut into one piece more than the edits allowed: (start, stop)."""
    cut = lambda i: F.floor(length * i / (max_distance + 1)).cast("int")
    return F.array(*(F.struct(F.lit(i).alias("piece"), cut(i).alias("start"), cut(i + 1).alias("stop")) for i in range(max_distance + 1)))


def _keys(text: Column, length: Column, max_distance: int, shifts: range) -> Column:
    """The pieces that a text holds if cut for another text's `length`, shifted a little each way."""

    def moved(shift: int) -> Column:
        inside = F.filter(_pieces(length, max_distance), lambda p: p["start"] + shift >= 0)
        return F.transform(
            inside,
            lambda p: F.struct(
                length.cast("int").alias("length"),
                p["piece"].alias("piece"),
                F.substring(text, p["start"] + shift + 1, p["stop"] - p["start"]).alias("text"),
            ),
        )

    return F.array_distinct(F.flatten(F.array(*map(moved, shifts))))


def match_bank_names(raw: DataFrame, banks: DataFrame, max_distance: int = 2) -> DataFrame:
    """Each name in the feed that is no bank's, with the bank it is a few edits from.

    Names are compared in lower case and with single spaces. Only names that share a piece
    are compared: k edits leave one of k + 1 pieces of a name intact, moved by k places at
    most. Two banks at the same distance give no suggestion.
    """
    names = raw.where(F.col("bank").isNotNull()).groupBy("bank").agg(F.count("*").alias("n_reviews"))
    names = names.join(banks, names.bank == banks.bank_name, "left_anti").withColumn("name", _folded(F.col("bank")))
    known = banks.select("bank_name", _folded(F.col("bank_name")).alias("known")).distinct()

    length = F.length("name")
    lengths = F.sequence(F.greatest(F.lit(0), length - max_distance), length + max_distance)
    asked = names.select("bank", "name", F.explode(lengths).alias("length"))
    near = range(-max_distance, max_distance + 1)
    asked = asked.select("bank", "name", F.explode(_keys(F.col("name"), F.col("length"), max_distance, near)).alias("key"))
    kept = known.select("bank_name", "known", F.explode(_keys(F.col("known"), F.length("known"), max_distance, range(1))).alias("key"))
    pairs = asked.join(kept, "key").select("bank", "name", "bank_name", "known").distinct()
    pairs = pairs.withColumn("distance", F.levenshtein("name", "known")).where(F.col("distance") <= max_distance)
    best = pairs.groupBy("bank", "distance").agg(F.min("bank_name").alias("low"), F.max("bank_name").alias("high"))
    best = best.groupBy("bank").agg(F.min(F.struct("distance", "low", "high")).alias("best"))
    return names.join(best, "bank", "left").select(
        "bank",
        "n_reviews",
        F.when(F.col("best.low") == F.col("best.high"), F.col("best.low")).alias("suggested_bank"),
        F.col("best.distance").alias("distance"),
    )
