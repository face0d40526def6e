"""How the vocabulary of each source departs from that of the other sources of its language.

Terms are counted under 64-bit digests, so the large shuffle moves numbers of fixed width
and no text. Beside it, the smallest and the largest term of each digest show where two
terms share one; only those are counted again by their text. Text is joined back for the
terms that the report names.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.storage import scratch, written

#: A-Z become a-z; letters and all characters beyond ASCII form terms, the rest separates them.
_TO_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: A task hands its counts on when it holds this many, and starts again.
_HELD = 1 << 20
#: About as many counts meet in one task when sources are compared, and as many cells at once.
_TOGETHER, _CELLS = 1 << 18, 1 << 20
#: Shares of a term are whole billionths.
_ONE = 1_000_000_000


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def counted() -> Iterator[pd.DataFrame]:
        named: dict[str, set[bytes]] = defaultdict(set)
        for (lang, source), (times, docs) in counts.items():
            if times:
                known, n = named[lang], len(times)
                yield pd.DataFrame(
                    {
                        "lang": [lang] * n,
                        "source": [source] * n,
                        "term": [t.decode("utf-8", "replace") for t in times],
                        "n": np.fromiter(times.values(), np.int64, n),
                        "docs": np.fromiter(map(docs.__getitem__, times), np.int64, n),
                        # One row of each term is enough to learn its name from.
                        "names": [t not in known for t in times],
                    }
                )
                known.update(times)
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
            terms = text.encode("utf-8", "surrogatepass").translate(_TO_TERMS).split()
            times, docs = counts[lang, source]
            times.update(terms)
            docs.update(set(terms))
        if sum(len(times) for times, _ in counts.values()) > _HELD:
            yield from counted()
    yield from counted()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 and the share of a term in whole billionths, every term counted once more than it was seen."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.lit(1) + F.call_function("div", F.lit(_ONE).cast("decimal(10,0)") * (wide(count) + 1), wide(total) + wide(terms))


def _kept_terms(counts: DataFrame, min_documents: int, digest_bits: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """The counts of all terms that enough documents of their language have, and their names.

    A term is known by `digest`, and by `spelled` too where other terms share the digest.
    """
    digest = F.shiftrightunsigned(F.xxhash64("term"), 64 - digest_bits)
    counts = counts.withColumn("digest", digest)

    def summed(rows: DataFrame, *key: str) -> DataFrame:
        # All sources of a term meet in one partition, where both steps find them.
        rows = rows.repartition("lang", "digest").groupBy("lang", "source", *key)
        rows = rows.agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        term = Window.partitionBy("lang", *key)
        rows = rows.withColumns({"lang_n": F.sum("n").over(term), "lang_docs": F.sum("docs").over(term)})
        return rows.where(F.col("lang_docs") >= min_documents).drop("docs", "lang_docs")

    by_digest = written(summed(counts.select("lang", "source", "digest", "n", "docs"), "digest"), f"{folder}/digests")
    known = by_digest.select("lang", "digest").distinct()
    names = counts.where("names").select("lang", "digest", "term").join(known, ["lang", "digest"], "left_semi")
    names = names.groupBy("lang", "digest").agg(F.min("term").alias("low"), F.max("term").alias("high"))
    names = written(names, f"{folder}/names")
    shared = written(names.where("low <> high").select("lang", "digest"), f"{folder}/shared")
    split = summed(
        counts.join(shared, ["lang", "digest"], "left_semi").withColumnRenamed("term", "spelled"), "digest", "spelled"
    )
    single = by_digest.join(shared, ["lang", "digest"], "left_anti").withColumn("spelled", F.lit(None).cast("string"))
    return written(single.unionByName(split), f"{folder}/terms"), names


def _compare_sources(rows: pd.DataFrame) -> pd.DataFrame:
    """The divergence of every source from every other over the terms of one part.

    Rows without a digest stand for the sources, with the share of a term they lack.
    """
    heads = rows[rows["digest"].isna()].sort_values("source")
    terms = rows[rows["digest"].notna()]
    sources, n = heads["source"].tolist(), len(heads)
    at = np.searchsorted(heads["source"].to_numpy(object), terms["source"].to_numpy(object))
    number = terms.groupby(["digest", "spelled"], dropna=False, sort=False).ngroup().to_numpy()
    order = np.argsort(number, kind="stable")
    number, at, share = number[order], at[order], terms["p"].to_numpy(np.int64)[order]
    count, step = int(number[-1]) + 1 if len(number) else 0, max(1, _CELLS // max(n, 1))
    total = np.zeros((n, n), np.int64)
    for start in range(0, count, step):
        low, high = np.searchsorted(number, [start, start + step])
        p = np.repeat(heads["p"].to_numpy(np.int64)[:, None], min(step, count - start), axis=1)
        p[at[low:high], number[low:high] - start] = share[low:high]
        for i in range(n):
            total[i] += ((p[i] - p) ** 2 // p).sum(axis=1)
    lang = rows["lang"].iloc[0]
    pairs = [(lang, sources[i], sources[o], int(total[i, o])) for i in range(n) for o in range(n) if o != i]
    return pd.DataFrame(pairs, columns=["lang", "source", "item", "value"])


def audit_sources(docs: DataFrame, min_documents: int = 3, top: int = 200, digest_bits: int = 64) -> DataFrame:
    """Compare the sources of each language: lang, source, part, item, value, rank.

    Part `pair` gives the divergence of a source from each other source (`item`): the sum
    over all terms of (p - q)^2 / q, with p and q the terms' shares in the two. Part `term`
    gives the `top` terms that a source has more often than its language, by the same
    figure. Both rank by falling value, then by item. A language keeps the terms that
    `min_documents` of its documents have. All arithmetic is exact, in whole numbers.

    Null texts, languages and sources count as ''. Sources without any term take part, and
    a language without terms has divergences of 0. Equal rows are documents of their own.
    The result has a row for each pair of sources of a language, so `source` should name
    thousands of them at most. Fewer `digest_bits` change no result; more terms are then
    counted by their text.
    """
    folder = scratch(docs, "sources")
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = texts.mapInPandas(_count_terms, "lang string, source string, term string, n long, docs long, names boolean")
    terms, names = _kept_terms(written(counts, f"{folder}/counts"), min_documents, digest_bits, folder)

    # One row per source, with what all its shares need.
    vocabulary = terms.select("lang", "digest", "spelled").distinct().groupBy("lang").agg(F.count("*").alias("terms"))
    groups = texts.select("lang", "source").distinct().join(vocabulary, "lang", "left")
    groups = groups.join(terms.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    groups = groups.fillna(0, ["terms", "total"])
    groups = written(groups.withColumn("lang_total", F.sum("total").over(Window.partitionBy("lang"))), f"{folder}/groups")
    shares = terms.join(groups, ["lang", "source"]).select(
        "lang", "source", "digest", "spelled",
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
    )

    parts = F.lit(1 + terms.count() // _TOGETHER)
    missing = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)
    heads = groups.select(
        "lang", "source", F.lit(None).cast("long").alias("digest"), F.lit(None).cast("string").alias("spelled"),
        missing.alias("p"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"),
    )
    dealt = shares.drop("q").withColumn("part", F.pmod(F.xxhash64("digest"), parts).cast("int"))
    pairs = heads.unionByName(dealt).groupBy("lang", "part")
    pairs = pairs.applyInPandas(_compare_sources, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    # Terms that tie with the last rank stay until their text decides.
    of_source = Window.partitionBy("lang", "source")
    gap = F.col("p") - F.col("q")
    marked = shares.where(gap > 0).withColumn("value", F.call_function("div", gap * gap, F.col("q")))
    marked = marked.withColumn("_rank", F.rank().over(of_source.orderBy(F.desc("value")))).where(F.col("_rank") <= top)
    marked = marked.join(names, ["lang", "digest"]).withColumn("item", F.coalesce("spelled", "low"))

    rank = F.row_number().over(of_source.orderBy(F.desc("value"), "item"))
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank")]
    return pairs.select(columns("pair")).unionByName(marked.select(columns("term")).where(F.col("rank") <= top))
