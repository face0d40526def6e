"""Mixing sources by a curriculum, in which each source's weight changes over training.

The area under a source's weight schedule is its share of the mix. Its documents queue up
in a random order; the words queued before a document are the demand that must have been
met when training reaches it, and inverting the schedule's running area turns that demand
into a position between 0 and 1. Sorted by position, the documents form the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DRAWS = 1 << 53


def steady_or_changing(first: Column, last: Column) -> Column:
    """A schedule that goes in a straight line from weight `first` to weight `last`."""
    knot = lambda at, weight: F.struct(F.lit(at).alias("at"), weight.cast("double").alias("weight"))
    return F.array(knot(0.0, first), knot(1.0, last))


def _stretches(knots: Column) -> Column:
    """The schedule between neighbouring knots, each with the area before it."""
    steps = F.transform(
        F.sequence(F.lit(1), F.size(knots) - 1),
        lambda i: F.struct(
            knots[i - 1]["at"].alias("at"),
            (knots[i]["at"] - knots[i - 1]["at"]).alias("width"),
            knots[i - 1]["weight"].alias("first"),
            knots[i]["weight"].alias("last"),
        ),
    )
    area = lambda total, s: total + s["width"] * (s["first"] + s["last"]) / 2
    return F.transform(
        steps, lambda s, i: s.withField("before", F.aggregate(F.slice(steps, F.lit(1), i), F.lit(0.0), area))
    )


def _position(stretches: Column, area: Column) -> Column:
    """Where the running area of the schedule reaches `area`."""
    inside = F.element_at(F.filter(stretches, lambda s: s["before"] <= area), -1)
    rest, slope = area - inside["before"], (inside["last"] - inside["first"]) / inside["width"]
    speed = inside["first"] + F.sqrt(F.greatest(F.lit(0.0), inside["first"] * inside["first"] + 2 * slope * rest))
    return inside["at"] + F.when(rest > 0, 2 * rest / speed).otherwise(0.0)


def source_targets(sizes: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add `target`: the words that the mix takes of each source (one row per source, with
    `source_size` and `weight`).

    All targets together are `share` times all sizes, dealt by weight. No source gives more
    than `max_repeats` times its size; what it cannot give is dealt to the others by weight.
    """
    limit = F.col("source_size") * max_repeats
    by_need = Window.orderBy(limit / F.col("weight"), "source")
    before = F.coalesce(F.sum(limit).over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    # Sources come in the order in which they fill up; the first that does not sets the level.
    ranked = sizes.where("weight > 0").withColumn("_level", (total - before) / left)
    open_ = F.when(limit / F.col("weight") > F.col("_level"), F.col("_level"))
    level = F.max(open_).over(Window.partitionBy())
    target = F.coalesce(F.least(limit.cast("double"), F.col("weight") * level), limit.cast("double"))
    return ranked.withColumn("target", target).drop("_level")


def mix_sources(
    docs: DataFrame, schedules: DataFrame, share: float = 1.0, max_repeats: int = 2, id_col: str = "doc_id"
) -> DataFrame:
    """All documents with what the mix takes of them, in the order in which training meets them.

    `docs` has an id, a `source` and a `size` in words, and is read twice. `schedules` gives
    each source a `schedule`: an array of (at, weight) from 0 to 1, straight in between.

    Adds `source_size`, `target` (see `source_targets`), `taken` (words taken, repeats
    counted) and `visits`: the position and the words of each time that the document is
    read. A source is read through from its start again until its target is reached; the
    last document is cut there. Documents that are not taken have no visits and come last.

    Null and negative sizes count as 0; empty documents are never visited. A null source is
    a source like others. Documents of a source without a schedule, or with no area under
    it, are not taken; their target is 0. The order depends on ids alone, not on how the table
    is stored; equal rows are interchangeable. Columns with the names of added ones are
    replaced.
    """
    added = ("source_size", "target", "taken", "visits")
    size = F.greatest(F.coalesce(F.col("size"), F.lit(0)), F.lit(0)).cast("long")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    draw = F.xxhash64(F.col(id_col), F.lit("curriculum")).bitwiseAND(_DRAWS - 1)
    queued = docs.drop(*added).withColumns({"size": size, "_draw": draw})
    queued = queued.withColumn("_part", F.floor(F.col("_draw") / (_DRAWS / parts)).cast("int"))

    # One row per source and part of its queue: the words before it, and the source's target.
    counts = queued.groupBy("source", "_part").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    stretches = schedules.select(F.col("source").alias("_of"), _stretches(F.col("schedule")).alias("_stretches"))
    end = F.element_at("_stretches", -1)
    weight = end["before"] + end["width"] * (end["first"] + end["last"]) / 2
    sizes = counts.groupBy("source").agg(F.sum("_words").alias("source_size"))
    sizes = sizes.join(stretches, F.col("source").eqNullSafe(F.col("_of")), "left").withColumn("weight", weight)
    targets = source_targets(sizes, share, max_repeats).drop("source", "source_size")
    sizes = sizes.select("source", "source_size").join(targets, F.col("source").eqNullSafe(F.col("_of")), "left")
    places = counts.join(sizes.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    places = places.select(
        F.col("source").alias("_source"), F.col("_part").alias("_place"), "_before", "source_size",
        F.coalesce("target", F.lit(0.0)).alias("target"), "weight", "_stretches",
    )

    upto = Window.partitionBy("source", "_part").orderBy("_draw", id_col, "size")
    within = F.sum("size").over(upto.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = queued.withColumn("_within", within).join(
        places, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_place"))
    )
    wanted = F.round("target").cast("long")

    def visit(turn: Column) -> Column:
        start = turn * F.col("source_size") + F.col("_before") + F.col("_within")
        words = F.greatest(F.lit(0), F.least("size", wanted - start)).cast("long")
        position = _position(F.col("_stretches"), F.col("weight") * start / wanted)
        return F.struct(F.when(words > 0, position).alias("position"), words.alias("words"))

    visits = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), visit), lambda v: v["words"] > 0)
    taken = F.aggregate("visits", F.lit(0).cast("long"), lambda total, v: total + v["words"])
    mixed = placed.withColumn("visits", visits).withColumn("taken", taken)
    first = F.when(F.size("visits") > 0, F.element_at("visits", 1)["position"])
    return mixed.orderBy(first.asc_nulls_last(), id_col).select(
        *[c for c in docs.columns if c not in added], *added
    )


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row per visit, sorted by `position`; `words` is how many of its words to read."""
    return mixed.select("*", F.inline("visits")).drop("visits").orderBy("position")
