"""Placing rows on shards by a weighted hash tree of regions, racks and shards."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. Its weight counts towards its rack and its region."""

    shard: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, racks_per_region: int = 3, shards_per_rack: int = 4) -> list[Shard]:
    """Equal shards 0 to `shards` - 1, filled up rack by rack and region by region."""
    racks = [s // shards_per_rack for s in range(shards)]
    return [Shard(s, f"region{r // racks_per_region}", f"rack{r}") for s, r in enumerate(racks)]


def with_new_shard(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a region of its own.

    No other weight changes, so rows move only into the new shard. (A shard added to an
    existing rack raises the weights above it; rows then move into that rack and region
    and settle anywhere below.)
    """
    new = max((s.shard for s in tree), default=-1) + 1
    return [*tree, Shard(new, f"region of {new}", f"rack of {new}", weight)]


def _draw(key: Column, node: str, weight: float) -> Column:
    """An exponential waiting time at rate `weight`, fixed by key and node: the shortest
    of several wins with a chance in proportion to its weight."""
    bits = F.xxhash64(key, F.lit(node)).bitwiseAND((1 << 53) - 1)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(weight)


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """Descend from region to rack to shard; at each level the shortest draw wins."""

    def descend(leaves: list[Shard], level: int) -> Column:
        if level == 3:
            return F.lit(leaves[0].shard)
        children: dict[object, list[Shard]] = {}
        for leaf in leaves:
            children.setdefault((leaf.region, leaf.rack, leaf.shard)[level], []).append(leaf)
        if len(children) == 1:
            return descend(leaves, level + 1)
        draws = [
            F.struct(_draw(key, f"{level}:{name}", sum(s.weight for s in part)), F.lit(i).alias("child"))
            for i, (name, part) in enumerate(children.items())
        ]
        first, *others = (descend(part, level + 1) for part in children.values())
        chosen = F.least(*draws)["child"]
        found = F.when(chosen == 0, first)
        for i, other in enumerate(others, 1):
            found = found.when(chosen == i, other)
        return found

    return descend([s for s in tree if s.weight > 0], 0)


def place_on_shards(rows: DataFrame, tree: list[Shard], key: str = "doc_id") -> DataFrame:
    """Add `shard`, and `slot`: the row's place in its shard, 0 onwards without a gap.

    The key and the tree alone decide the shard: rows with equal keys share one, and rows
    with a null key do too. Slots follow a hash of the key: rows are numbered within parts
    of each shard, and the parts' counts, of which there are at most shards times shuffle
    partitions, give each part its first slot. Existing columns named `shard` or `slot`
    are replaced.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(parts))
    placed = rows.withColumn("shard", shard_of(F.col(key), tree)).withColumn("_part", part)
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "_part").agg(F.count("*").alias("_rows"))
    firsts = counts.select("shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(key))
    numbered = placed.withColumn("_row", within).join(F.broadcast(firsts), ["shard", "_part"])
    slot = (F.col("_first") + F.col("_row") - 1).cast("long")
    return numbered.select(*[c for c in rows.columns if c not in ("shard", "slot")], "shard", slot.alias("slot"))
