"""Themes that a bank's reviews suggest: groups of keywords found in the same reviews."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _contrast(similar: np.ndarray, groups: np.ndarray) -> float:
    """Mean similarity of pairs within groups less that of pairs across them."""
    one, two = np.triu_indices(len(groups), 1)
    within = groups[one] == groups[two]
    if within.all() or not within.any():
        return 0.0
    return float(similar[one, two][within].mean() - similar[one, two][~within].mean())


def grouped_terms(similar: np.ndarray, fewest: int = 3, most: int = 7) -> np.ndarray:
    """A group number for each term, given how similar each two are.

    The two groups with the highest mean similarity are joined until `most` are left, and on
    to `fewest`; the number of groups with the best contrast is kept. Terms then move to
    other groups while that makes terms of a group more alike than terms of two.
    """
    groups = np.arange(len(similar))
    best, score = groups, -np.inf
    while len(names := np.unique(groups)) > fewest:
        member = (groups == names[:, None]).astype(float)
        mean = member @ similar @ member.T / np.outer(member.sum(axis=1), member.sum(axis=1))
        mean[np.tril_indices(len(names))] = -1
        one, two = np.unravel_index(mean.argmax(), mean.shape)
        groups = np.where(groups == names[two], names[one], groups)
        if len(names) - 1 <= most and (found := _contrast(similar, groups)) > score:
            best, score = groups, found
    while _contrast(similar, best) < 0:
        moves = [np.where(np.arange(len(best)) == i, g, best) for i in range(len(best)) for g in np.unique(best)]
        moves = [m for m in moves if len(np.unique(m)) >= fewest]
        better = max(moves, key=lambda m: _contrast(similar, m))
        if _contrast(similar, better) <= _contrast(similar, best):
            break
        best = better
    return best


def discover_themes(weights: DataFrame, keywords: DataFrame, by: str = "bank", doc: str = "review_id") -> DataFrame:
    """Group each bank's keywords into three to seven themes, named after their best keyword.

    `weights` tells which reviews hold which keywords, `keywords` their df and score. Two
    keywords are as similar as the share of reviews holding either that hold both. Reviews
    are counted per pair of keywords before the shuffle; a task gets a bank's pairs only,
    which the size of its vocabulary bounds. Banks with fewer than three keywords have a
    theme for each.
    """
    held = weights.groupBy(by, doc).agg(F.array_sort(F.collect_set("term")).alias("terms"))
    pairs = held.select(by, "terms", F.posexplode("terms").alias("i", "one"))
    pairs = pairs.select(by, "one", F.explode(F.slice("terms", F.col("i") + 2, F.size("terms"))).alias("two"))
    both = pairs.groupBy(by, "one", "two").agg(F.count("*").alias("n"))
    # A keyword's own row carries its figures.
    own = keywords.select(by, F.col("term").alias("one"), F.lit(None).cast("string").alias("two"), F.col("df").alias("n"), "score")

    def group(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows[rows["two"].isna()].sort_values("one")
        terms, df, n = own["one"].tolist(), own["n"].to_numpy(float), len(own)
        place = {t: i for i, t in enumerate(terms)}
        similar = np.zeros((n, n))
        for one, two, shared in rows.loc[rows["two"].notna(), ["one", "two", "n"]].itertuples(index=False):
            a, b = place[one], place[two]
            similar[a, b] = similar[b, a] = shared / (df[a] + df[b] - shared)
        groups = grouped_terms(similar)
        # Terms are in string order, so the first of equal scores names the theme.
        score = own["score"].to_numpy()
        names = {g: terms[max(np.flatnonzero(groups == g), key=lambda i: (score[i], -i))] for g in set(groups)}
        out = [(rows[by].iloc[0], t, names[g], int(d), s) for t, g, d, s in zip(terms, groups, df, score, strict=True)]
        return pd.DataFrame(out, columns=[by, "term", "theme", "df", "score"])

    rows = own.unionByName(both, allowMissingColumns=True)
    return rows.groupBy(by).applyInPandas(group, f"{by} string, term string, theme string, df long, score double")
