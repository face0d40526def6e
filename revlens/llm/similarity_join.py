"""Finding documents whose word-shingle sets are nearly equal, without comparing all pairs.

Every set is cut into slices by a hash of its shingles, one more than two linked sets can
differ in, so linked sets agree on a whole slice. Shingles of widespread passages are left
out of the slices where enough others remain, as they would connect unlike documents.
Unlike documents may still agree on a slice, so those of a slice are compared by small
sketches first. Documents whose sketches are close form a cluster of similar documents. A
cluster is dealt into groups of bounded size, and for each group the union of its shingles
is kept as a column of a token-group matrix. The overlap
of a document with that union bounds its similarity to every member, so a group is opened,
and its members compared exactly, only where the bound reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.key_filter import HashFilter, key_filter, likely_among
from revlens.llm.shingles import mixed, shingle_set
from revlens.llm.storage import scratch, written

#: Set sizes that may be cut alike span this ratio.
_BAND = 1.5
#: With more slices than this, a set with an empty slice needs no second cutting: that as many
#: differences as slices hit every other slice has a chance below one in a million.
_SURE = 24
#: With more slices than this, a set is cut without its widespread shingles if the others are
#: this share of it; below the second share it is cut whole as well. If one of two linked sets
#: reaches the second share, both reach the first, so both are cut alike in one way at least.
_SURE_WITHOUT, _RARE_ENOUGH, _MOSTLY_RARE = 40, 0.37, 0.5
#: A shingle is widespread if so many of the texts counted together have it. They are counted
#: together until they have this many shingles.
_WIDESPREAD, _COUNTED = 5, 1 << 19
#: About as many documents, or shingles where documents are long, are in a group of the matrix.
GROUP_DOCUMENTS, GROUP_SHINGLES = 256, 1 << 18
#: Most bits of a sketch, about as many documents of a slice as are compared with as many others
#: at once, and about as many rows as one call compares.
_SKETCH_BITS, SLICE_DOCUMENTS, _COMPARED = 1 << 14, 1024, 1 << 15


def slice_keys(tokens: np.ndarray, percent: int, widespread: np.ndarray | None = None) -> np.ndarray:
    """Keys of which two sets share one at least if their Jaccard similarity is at least
    `percent` / 100. An empty set has none. `widespread` marks tokens that many sets have."""
    n = len(tokens)
    if not n:
        return np.empty(0, np.int64)
    rare = tokens if widespread is None else tokens[~widespread]
    band = int(np.floor(np.log(n) / np.log(_BAND) + 1e-9))
    # A partner is larger by 100 / percent at most, so it can lie in the next band.
    upper = int(np.floor(np.log(n * 100 / percent) / np.log(_BAND) + 1e-9))
    keys = []
    for b in range(band, upper + 1):
        largest = int(np.ceil(_BAND ** (b + 1)))
        slices = (100 - percent) * 2 * largest // (100 + percent) + 1
        without = slices > _SURE_WITHOUT and percent >= 80 and widespread is not None
        if without and len(rare) >= _RARE_ENOUGH * n:
            keys.append(_cut(rare, slices, b * 16 + 8)[0])
        if without and len(rare) >= _MOSTLY_RARE * n:
            continue
        for seed in range(8):
            found, full = _cut(tokens, slices, b * 16 + seed)
            keys.append(found)
            if full or slices > _SURE:
                break
    return np.concatenate(keys).view(np.int64)


def _cut(tokens: np.ndarray, slices: int, way: int) -> tuple[np.ndarray, bool]:
    """A key for each slice that is not empty, and whether none is."""
    where = (mixed(tokens + np.uint64(way % 16 + 1)) % np.uint64(slices)).astype(np.int64)
    sums = np.zeros(slices, np.uint64)
    np.add.at(sums, where, mixed(tokens))
    used = np.bincount(where, minlength=slices) > 0
    salt = np.uint64(way << 32) + np.flatnonzero(used).astype(np.uint64)
    return mixed(sums[used] ^ mixed(salt)), bool(used.all())


def parity_sketch(tokens: np.ndarray) -> bytes:
    """A bit for each value of a short hash, set if an odd number of tokens have that value.

    Two sketches of one length differ in no more bits than their sets in tokens."""
    bits = min(_SKETCH_BITS, max(64, 1 << len(tokens).bit_length()))
    at = (mixed(tokens + np.uint64(11)) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=bits) & 1).tobytes()


def may_link(
    left: list[bytes], right: list[bytes], left_sizes: np.ndarray, right_sizes: np.ndarray, percent: int
) -> np.ndarray:
    """For each pair of sketches, whether sets of these sizes can link; true for all that do."""
    length = min(map(len, [*left, *right]))

    def signs(sketches: list[bytes]) -> np.ndarray:
        rows = []
        for sketch in sketches:
            row = np.frombuffer(sketch, np.uint8)
            # The halves of a sketch add up to the sketch of half the length.
            while len(row) > length:
                row = row[: len(row) // 2] ^ row[len(row) // 2 :]
            rows.append(row)
        return np.unpackbits(np.stack(rows), axis=1).astype(np.float32) * 2 - 1

    differing = (8 * length - signs(left) @ signs(right).T) / 2
    return (100 + percent) * differing <= (100 - percent) * (left_sizes[:, None] + right_sizes[None, :])


def _connecting(near: np.ndarray) -> Iterator[tuple[int, int]]:
    """Few pairs that connect what the symmetric matrix `near` connects."""
    waiting = near.sum(axis=1) > near.diagonal()
    for first in np.flatnonzero(waiting):
        if waiting[first]:
            reached = np.zeros(len(near), bool)
            reached[first] = True
            new = reached
            while new.any():
                new = near[new].any(axis=0) & ~reached
                reached = reached | new
            waiting &= ~reached
            yield from ((int(i), int(first)) for i in np.flatnonzero(reached) if i != first)


def _among(tokens: np.ndarray, union: np.ndarray) -> np.ndarray:
    """The tokens that the sorted `union` has."""
    at = np.searchsorted(union, tokens)
    inside = at < len(union)
    return tokens[inside][union[at[inside]] == tokens[inside]]


def _overlaps(queries: list[np.ndarray], columns: list[np.ndarray], union: np.ndarray) -> np.ndarray:
    """The number of shared tokens of every query and column, a slice of the union at a time."""

    def placed(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(union, np.concatenate(sets))
        order = np.argsort(at, kind="stable")
        return at[order], np.repeat(np.arange(len(sets)), [len(t) for t in sets])[order]

    (q_at, q_row), (c_at, c_row) = placed(queries), placed(columns)
    overlap = np.zeros((len(queries), len(columns)), np.int64)
    for start in range(0, len(union), 4096):
        blocks = []
        for at, row, n in ((q_at, q_row, len(queries)), (c_at, c_row, len(columns))):
            low, high = np.searchsorted(at, [start, start + 4096])
            blocks.append(np.zeros((n, 4096), np.float32))
            blocks[-1][row[low:high], at[low:high] - start] = 1
        overlap += (blocks[0] @ blocks[1].T).astype(np.int64)
    return overlap


def linked_in_groups(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> Iterator[tuple[int, int]]:
    """Index pairs that connect all linked sets of `left` with those of `right` (or with
    each other): a link between sets that other links connect already is left out."""
    columns = left if right is None else right
    union, times = np.unique(np.concatenate(columns), return_counts=True)
    shared = left if right is None else [_among(t, union) for t in left]
    # The union's bound for every member of the group decides whether a query opens it.
    kept = [i for i, t in enumerate(left) if 100 * len(shared[i]) >= percent * len(t)]
    if not kept:
        return
    # Only tokens of two sets or more can overlap.
    union = union[times > 1] if right is None else np.unique(np.concatenate([shared[i] for i in kept]))
    overlap = _overlaps([_among(shared[i], union) for i in kept], [_among(t, union) for t in columns], union)
    total = np.array([len(left[i]) for i in kept])[:, None] + np.array([len(t) for t in columns])[None, :] - overlap
    parent = list(range(len(left) + len(columns)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    shift = 0 if right is None else len(left)
    for q, m in zip(*np.nonzero(100 * overlap >= percent * total), strict=True):
        a, b = root(kept[q]), root(shift + int(m))
        if a != b:
            parent[a] = b
            yield kept[q], int(m)


def similar_documents(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's class of near duplicates: doc_id, n_shingles, component_id.

    Two documents link when their sets of distinct `words`-word shingles have a Jaccard
    similarity of at least `percent` / 100; `component_id` is the smallest id reachable by
    links. Documents without words link with nothing. Equal sets are compared once. Ids
    must not be null to be linked; a repeated id counts as one document with several
    texts. Columns other than the id and the text are not read.
    """
    folder = scratch(docs, "similar-documents")
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, whole, often, block = [], [], [np.empty(0, np.uint64)], []
            held = 0
            for i, text in enumerate(batch["text"], 1):
                tokens = shingle_set(text, words)
                sizes.append(len(tokens))
                whole.append(mixed(mixed(tokens) + np.uint64(7)).sum(dtype=np.uint64).astype(np.int64) if len(tokens) else None)
                block.append(tokens)
                held += len(tokens)
                if held > _COUNTED or i == len(batch):
                    found, times = np.unique(np.concatenate(block), return_counts=True)
                    often.append(found[times >= _WIDESPREAD])
                    block, held = [], 0
            out = pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "whole": pd.array(whole, "Int64")})
            # The first row of a batch tells which shingles the batch has often.
            common = np.unique(np.concatenate(often)).view(np.int64)
            out["often"] = [common if i == 0 else None for i in range(len(batch))]
            yield out

    def sliced(repeated: HashFilter | None) -> DataFrame:
        """The slices of each class's first document; only repeated ones if these are given."""

        def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                hashes = batch["id_hash"].to_numpy()
                batch, keys, sizes, sketches = batch[~copied.holds(hashes) | mistaken.holds(hashes)], [], [], []
                for text in batch["text"]:
                    tokens = shingle_set(text, words)
                    found = slice_keys(tokens, percent, widespread.holds(tokens))
                    keys.append(found if repeated is None else found[repeated.holds(found)])
                    sizes.append(len(tokens))
                    sketches.append(parity_sketch(tokens) if repeated is not None and len(keys[-1]) else None)
                if keys:
                    yield pd.DataFrame({"doc_id": batch["doc_id"], "slices": keys, "n": sizes, "sketch": sketches})

        return hashed.mapInPandas(cut, "doc_id long, slices array<long>, n long, sketch binary")

    cut_up = written(source.mapInPandas(measure, "doc_id long, n_shingles long, whole long, often array<long>"), f"{folder}/sets")
    widespread = HashFilter(cut_up.select(F.explode("often")).distinct())
    # Equal sets are one class, which its smallest id stands for.
    filled = cut_up.where("doc_id is not null and n_shingles > 0")
    classes = filled.groupBy("whole", "n_shingles").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    classes = written(classes, f"{folder}/classes")
    copies = filled.join(classes.where("copies > 1"), ["whole", "n_shingles"]).select(
        F.col("doc_id").alias("a"), F.col("first").alias("b")
    )
    others = written(copies.where("a <> b").select(F.col("a").alias("doc_id")).distinct(), f"{folder}/copies")
    # Slices are cut twice, as there are too many to keep. They are shuffled once, to be
    # counted; most belong to one document, and a filter leaves those where they are.
    copied = key_filter(others)
    suspected = filled.where(likely_among(copied)(F.col("doc_id"))).select("doc_id")
    mistaken = key_filter(suspected.join(others, "doc_id", "left_anti"))
    hashed = source.where("doc_id is not null").withColumn("id_hash", F.xxhash64("doc_id"))
    repeated = written(sliced(None).select(F.explode("slices").alias("slice")).groupBy("slice").count().where("count > 1").select("slice"), f"{folder}/repeated")
    candidates = written(sliced(HashFilter(repeated)).where("sketch is not null"), f"{folder}/candidates")
    near = _near_in_slices(candidates, percent, folder)
    clusters = connected_components(near, f"{folder}/clusters")
    lengths = filled.groupBy(F.col("doc_id").alias("node")).agg(F.sum("n_shingles").alias("n"))
    groups = F.ceil(F.greatest(F.count("*") / GROUP_DOCUMENTS, F.sum("n") / GROUP_SHINGLES))
    sizes = clusters.join(lengths, "node").groupBy("component").agg(groups.alias("groups"))
    group = F.pmod(F.xxhash64("node"), F.col("groups")).cast("int")
    dealt = clusters.join(sizes, "component").select(F.col("node").alias("doc_id"), "component", "groups", group.alias("g"))

    links = _links_in_clusters(hashed, written(dealt, f"{folder}/dealt"), words, percent, folder)
    found = connected_components(links.unionByName(copies), f"{folder}/components")
    joined = cut_up.join(found, cut_up.doc_id == found.node, "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _near_in_slices(candidates: DataFrame, percent: int, folder: str) -> DataFrame:
    """Pairs that connect all documents which share a slice and may link by their sketches."""
    slices = candidates.select("doc_id", F.explode("slices").alias("slice"))
    half = [F.sum(F.xxhash64("doc_id").bitwiseAND((1 << 32) - 1)), F.sum(F.shiftrightunsigned(F.xxhash64("doc_id"), 32))]
    members = [F.count("*").alias("size"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")]
    shared = slices.groupBy("slice").agg(*members, half[0].alias("x"), half[1].alias("y")).where("low <> high")
    # One slice will do for all that the same documents share.
    blocks = F.ceil(F.col("size") / SLICE_DOCUMENTS).cast("int").alias("blocks")
    shared = shared.groupBy("size", "low", "high", "x", "y").agg(F.min("slice").alias("slice")).select("slice", "size", blocks)
    shared = written(shared, f"{folder}/shared")
    calls = (shared.agg(F.sum(F.col("size") * F.col("blocks"))).first()[0] or 0) // _COMPARED + 1

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["slice", "one", "two", "g"])
        key = rows[["slice", "one", "two"]].to_numpy()
        edges = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1).tolist(), len(rows)]
        ids, sizes, sketches, g = (rows[c].to_numpy() for c in ("doc_id", "n", "sketch", "g"))
        pairs = []
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            middle = start + int(np.searchsorted(g[start:stop], g[start], "right"))
            one, two = slice(start, middle), slice(middle if middle < stop else start, stop)
            found = may_link(list(sketches[one]), list(sketches[two]), sizes[one], sizes[two], percent)
            if middle < stop:
                both = np.zeros((stop - start, stop - start), bool)
                both[: middle - start, middle - start :] = found
                found = both | both.T
            pairs += [(ids[start + a], ids[start + b]) for a, b in _connecting(found)]
        return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64").drop_duplicates()

    g = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int").alias("g")
    placed = slices.join(shared, "slice").select("doc_id", "slice", "blocks", g)
    placed = placed.join(candidates.select("doc_id", "n", "sketch"), "doc_id")
    # Every pair of blocks meets once, the pair of a block with itself included.
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumns({"one": F.least("g", "other"), "two": F.greatest("g", "other")}).drop("other", "blocks")
    call = F.pmod(F.xxhash64("slice", "one", "two"), F.lit(calls))
    return written(placed.groupBy(call).applyInPandas(compare, "a long, b long"), f"{folder}/near")


def _links_in_clusters(hashed: DataFrame, dealt: DataFrame, words: int, percent: int, folder: str) -> DataFrame:
    """Links that connect the linked documents of every cluster, from each pair of its groups."""
    members = key_filter(dealt.select("doc_id"))

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[members.holds(batch["id_hash"].to_numpy())]
            if len(batch):
                tokens = [shingle_set(t, words).view(np.int64) for t in batch["text"]]
                yield pd.DataFrame({"doc_id": batch["doc_id"], "tokens": tokens})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        tokens = [t.view(np.uint64) for t in rows["tokens"]]
        ids, side = rows["doc_id"].to_numpy(), rows["g"].to_numpy()
        first = side == rows["one"].iloc[0]
        one, two = np.flatnonzero(first), np.flatnonzero(~first)
        pairs = linked_in_groups([tokens[i] for i in one], [tokens[i] for i in two] if len(two) else None, percent)
        second = two if len(two) else one
        return pd.DataFrame([(ids[one[a]], ids[second[b]]) for a, b in pairs], columns=["a", "b"], dtype="int64")

    sets = hashed.mapInPandas(gather, "doc_id long, tokens array<long>").join(dealt, "doc_id")
    # Every pair of groups meets once, the pair of a group with itself included.
    other = F.explode(F.sequence(F.lit(0), (F.col("groups") - 1).cast("int"))).alias("other")
    paired = sets.select("*", other).select(
        "doc_id", "component", "g", "tokens", F.least("g", "other").alias("one"), F.greatest("g", "other").alias("two")
    )
    return written(paired.groupBy("component", "one", "two").applyInPandas(compare, "a long, b long"), f"{folder}/found")
