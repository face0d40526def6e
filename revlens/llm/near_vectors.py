"""Near-duplicate embeddings through a neighbour graph refined by NN-descent."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.storage import scratch, written

log = logging.getLogger("revlens")

#: Vectors that one task compares with each other, or with another such block.
BLOCK = 1024
#: Vectors of a seed bucket that one task takes.
CROWD = 1 << 16
_EDGES = "a long, b long, similarity float"


def _unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _best(ids: np.ndarray, classes: np.ndarray, rows: np.ndarray, k: int) -> pd.DataFrame:
    """The `k` nearest of a block's vectors to each of them, outside its own class."""
    similar = np.where(classes[:, None] == classes, -2, rows @ rows.T)
    k = min(k, len(ids) - 1)
    if k < 1:
        return pd.DataFrame({"a": [], "b": [], "similarity": []})
    near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
    found = np.take_along_axis(similar, near, axis=1)
    return pd.DataFrame({"a": np.repeat(ids, k), "b": ids[near].ravel(), "similarity": found.ravel()})[found.ravel() > -2]


def _nearest(edges: DataFrame, k: int) -> DataFrame:
    """The `k` best distinct neighbours of each node."""
    distinct = edges.groupBy("a", "b").agg(F.max("similarity").alias("similarity"))
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("similarity"), "b"))
    return distinct.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")


def _planes(count: int, threshold: float, missed: float) -> tuple[int, int]:
    """Hyperplanes per table, and as many tables as leave a share of at most `missed` of
    the pairs at the threshold without a common bucket."""
    bits, tables = max(0, int(np.log2(max(1, count / 64)))), 6
    apart = 1 - (1 - np.arccos(np.clip(threshold, -0.9, 1)) / np.pi) ** bits
    while apart**tables > max(missed, 0.001):
        tables += 1
    return bits, tables


def _seed_graph(vectors: DataFrame, k: int, turn: int, bits: int, tables: int) -> DataFrame:
    """Neighbours among vectors on the same side of random hyperplanes, new ones each turn."""

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = np.stack(batch["vector"].to_numpy())
                for table in range(turn * tables, (turn + 1) * tables):
                    planes = np.random.default_rng(table).normal(size=(rows.shape[1], max(1, bits)))
                    codes = (rows @ planes > 0) @ (1 << np.arange(max(1, bits))) * (bits > 0)
                    yield batch.assign(table=table, code=codes)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        # A crowded bucket, as many near copies make, is compared in blocks.
        group = group.sort_values("vec_id")
        blocks = [group[i : i + BLOCK] for i in range(0, len(group), BLOCK)]
        return pd.concat([_best(b["vec_id"].to_numpy(), b["component"].to_numpy(), _unit_rows(b["vector"]), k) for b in blocks])

    coded = vectors.mapInPandas(signed, "vec_id long, label string, vector array<double>, component long, table int, code long")
    # Only near copies crowd a bucket. It is split by its own size, and differently in each
    # table, so that vectors apart in one still meet in others.
    bucket = ["label", "table", "code"]
    crowded = coded.groupBy(bucket).count().where(F.col("count") > CROWD)
    parts = F.coalesce(F.ceil(F.col("count") / CROWD), F.lit(1))
    # There is a crowded bucket for every 65,536 codes at most.
    salted = coded.join(F.broadcast(crowded), bucket, "left").withColumn("salt", F.pmod(F.xxhash64("vec_id", "table"), parts)).drop("count")
    return salted.groupBy("label", "table", "code", "salt").applyInPandas(compare, _EDGES)


def _refined(edges: DataFrame, vectors: DataFrame, count: int, k: int) -> DataFrame:
    """One round of NN-descent: neighbours of a node are proposed to each other."""
    back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "similarity")
    # A node proposes its nearest neighbours and the nearest of those that name it.
    around = edges.unionByName(_nearest(back, k)).select(F.col("a").alias("centre"), F.col("b").alias("vec_id")).distinct()

    def introduce(group: pd.DataFrame) -> pd.DataFrame:
        group, found = group.sort_values("centre"), []
        rows, ids, classes = _unit_rows(group["vector"]), group["vec_id"].to_numpy(), group["component"].to_numpy()
        edges_of = np.flatnonzero(np.diff(group["centre"].to_numpy(), prepend=-1, append=-1))
        for low, high in zip(edges_of[:-1], edges_of[1:], strict=True):
            found.append(_best(ids[low:high], classes[low:high], rows[low:high], 3))
        return pd.concat(found)

    blocks = 1 + count * k // 50_000
    dealt = around.join(vectors.select("vec_id", "vector", "component"), "vec_id")
    proposed = dealt.groupBy(F.pmod(F.xxhash64("centre"), F.lit(blocks)).alias("block")).applyInPandas(
        introduce, _EDGES
    )
    return _nearest(edges.unionByName(proposed), k)


def _outside(edges: DataFrame, vectors: DataFrame) -> DataFrame:
    """The edges between different classes."""
    for end in "a", "b":
        edges = edges.join(vectors.select(F.col("vec_id").alias(end), F.col("component").alias(f"class_{end}")), end)
    return edges.where("class_a <> class_b").select("a", "b", "similarity")


def _audited_recall(vectors: DataFrame, threshold: float, sample: int, small: int) -> float:
    """Share of a vector's true links that its class holds, by brute force.

    It is averaged over the sampled vectors that have links, apart for those with at most
    `small` links and those with more; the lower average counts. The sample grows up to
    16-fold while it has fewer than 30 vectors with few links.
    """
    for size in (sample, 4 * sample, 16 * sample):
        asked = vectors.orderBy(F.xxhash64("vec_id", F.lit("audit"))).limit(size).toPandas()
        if asked.empty:
            return 1.0
        ids, labels, rows = asked["vec_id"].to_numpy(), asked["label"].to_numpy(), _unit_rows(asked["vector"])
        classes = asked["component"].to_numpy()

        def search(batches: Iterator[pd.DataFrame], ids=ids, labels=labels, rows=rows, classes=classes) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for i in range(0, len(batch), BLOCK):
                    part = batch[i : i + BLOCK]
                    near = (rows @ _unit_rows(part["vector"]).T >= threshold) & (labels[:, None] == part["label"].to_numpy())
                    near &= ids[:, None] != part["vec_id"].to_numpy()
                    held = near & (classes[:, None] == part["component"].to_numpy())
                    yield pd.DataFrame({"a": ids, "n": near.sum(axis=1), "held": held.sum(axis=1)}).query("n > 0")

        links = vectors.mapInPandas(search, "a long, n long, held long").groupBy("a").agg(F.sum("n").alias("n"), F.sum("held").alias("held"))
        found = links.groupBy(F.col("n") <= small).agg(F.avg(F.col("held") / F.col("n")), F.count("*")).collect()
        if len(asked) < size or any(few and n >= 30 for few, _, n in found):
            break
    return min((recall for _, recall, _ in found), default=1.0)


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    neighbours: int = 8,
    target_recall: float = 0.98,
    max_rounds: int = 6,
    audit_sample: int = 500,
) -> DataFrame:
    """Each vector's links and class: vec_id, n_links, component_id.

    Two vectors link if their labels are equal and not null and their cosine, in double
    precision, is at least `threshold`. Vectors that are null, empty or zero, or hold null
    or non-finite components, link with nothing. Equal vectors are compared once.

    The neighbour graph is refined until no new link joins two classes and a brute-force
    audit of `audit_sample` vectors finds `target_recall` of their links. It is an error
    if `max_rounds` in a row bring no new link and the recall is still lower. Near copies fill each other's lists, so after each
    round the lists make room for neighbours outside the class. In the end all members
    of a class are compared with each other, block by block, which makes `n_links` exact
    within it. A class of m vectors costs (m / 1024)^2 block products. All vectors with
    the same label must have the same length. Ids must be unique.
    """
    folder = scratch(embeddings, "near-vectors")
    source = embeddings.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).cast("string").alias("label"))
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    valid = source.where(F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
    first = F.min("vec_id").alias("vec_id")
    classes = written(valid.groupBy("label", "vector").agg(first, F.count("*").alias("copies")), f"{folder}/classes")
    vectors, count = classes.select("vec_id", "label", "vector"), classes.count()

    members, before, idle, turn = vectors.withColumn("component", F.col("vec_id")), count, 0, 0
    edges = links = None
    bits, tables = _planes(count, threshold, 1 - target_recall)
    while True:
        seeds = _seed_graph(members, neighbours, turn, bits, tables)
        seeds = seeds if edges is None else seeds.unionByName(_outside(edges, members))
        edges = written(_nearest(seeds, neighbours), f"{folder}/seeds{turn}")
        edges = written(_refined(edges, members, count, neighbours), f"{folder}/graph{turn}")
        near = edges.where(F.col("similarity") >= threshold - 1e-6).select("a", "b")
        links = near if links is None else links.unionByName(near)
        components = written(connected_components(links, f"{folder}/links{turn}"), f"{folder}/components{turn}")
        links = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
        classed = vectors.join(components, vectors.vec_id == components.node, "left")
        members = written(classed.select("vec_id", "label", "vector", F.coalesce("component", "vec_id").alias("component")), f"{folder}/members{turn}")
        recall, now = _audited_recall(members, threshold, audit_sample, neighbours), members.select("component").distinct().count()
        turn, idle, before, joined = turn + 1, 0 if now < before else idle + 1, now, now < before
        log.info("near-duplicate vectors: recall %.4f, %d classes after %d rounds", recall, now, turn)
        if not joined and recall >= target_recall:
            break
        if idle >= max_rounds:
            raise RuntimeError(f"near-duplicate vectors: recall {recall:.4f} is below {target_recall} after {turn} rounds")

    exact, pairs = _compared_classes(classes, components, threshold, folder)
    final = connected_components(pairs, f"{folder}/final")
    own = classes.select("label", "vector", F.col("vec_id").alias("first"), "copies")
    member = valid.join(own, ["label", "vector"]).select("vec_id", "first", "copies")
    joined = member.join(exact.withColumnRenamed("vec_id", "first"), "first", "left").join(
        final.withColumnRenamed("node", "first"), "first", "left"
    )
    linked = joined.select(
        "vec_id",
        (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    return source.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id"),
    )


def _compared_classes(classes: DataFrame, components: DataFrame, threshold: float, folder: str) -> tuple[DataFrame, DataFrame]:
    """Exact numbers of links of all members of each class, and links that connect them."""
    sizes = components.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = components.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    members = classes.join(dealt, classes.vec_id == dealt.node).select("vec_id", "vector", "copies", "component", "blocks", "block")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    # Each pair of blocks of a class meets once, a block with itself included.
    paired = members.select("*", other).withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        rows, ids, copies = _unit_rows(group["vector"]), group["vec_id"].to_numpy(), group["copies"].to_numpy()
        side = (group["block"] == group["one"].iloc[0]).to_numpy()
        near = rows @ rows.T >= threshold
        np.fill_diagonal(near, False)
        if not side.all():
            near &= side[:, None] != side[None, :]
        # Of the many links, only each vector's connection to the first of its group goes on.
        parent = np.arange(len(ids))
        for i in range(len(ids)):
            reach = np.flatnonzero(near[i])
            if len(reach):
                roots = np.unique(parent[np.append(reach, i)])
                parent[np.isin(parent, roots)] = roots[0]
        linked = near.any(axis=1)
        return pd.DataFrame({"vec_id": ids, "n": near @ copies, "root": ids[parent]})[linked]

    found = paired.groupBy("component", "one", "two").applyInPandas(compare, "vec_id long, n long, root long")
    found = written(found, f"{folder}/compared")
    return found.groupBy("vec_id").agg(F.sum("n").alias("n")), found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))
