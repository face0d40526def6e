"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashed letter pairs and triples.
DIMENSIONS = 1 << 13
UNKNOWN = "und"

_IS_BREAK = np.array([not (chr(b).isalpha() or b >= 128) for b in range(256)])


def has_letter(text: str | None) -> bool:
    return bool(text) and any(c.isalpha() for c in text)


def _gram_weights(text: str) -> np.ndarray:
    """Damped counts of the pairs and triples of bytes in lower-case words."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)
    blank = _IS_BREAK[codes]
    codes = np.where(blank, 32, codes)[~(blank & np.roll(blank, 1)) | (np.arange(len(codes)) == 0)].astype(np.uint32)
    pairs = codes[:-1] * np.uint32(257) + codes[1:]
    triples = pairs[:-1] * np.uint32(263) + codes[2:] + np.uint32(1 << 20)
    hashed = (np.concatenate([pairs, triples]) * np.uint32(2654435761)) >> np.uint32(19)
    return np.log1p(np.bincount(hashed, minlength=DIMENSIONS)).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def fit_centroids(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 2000,
    clusters: int = 4,
    rounds: int = 10,
) -> pd.DataFrame:
    """Learn centroids from texts with a known language: lang, centroid, reach, and the
    inverse document frequencies in the frame's `attrs["idf"]`.

    About `per_language` texts of each language, chosen by a hash of the text, are used.
    `reach` is the similarity that all but one in a thousand of a centroid's own texts
    have. Rows without a language or without letters teach nothing.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        "lang is not null and text is not null"
    )
    counts = rows.groupBy("lang").count()
    chance = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    sample = rows.join(F.broadcast(counts), "lang").where(chance * F.col("count") < per_language).drop("count")

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, n = np.zeros(DIMENSIONS), 0
        for batch in batches:
            for text in filter(has_letter, batch["text"]):
                seen, n = seen + (_gram_weights(text) > 0), n + 1
        yield pd.DataFrame({"n": [n], "seen": [seen]})

    n, seen = 0, np.zeros(DIMENSIONS)
    for row in sample.mapInPandas(frequencies, "n long, seen array<double>").toLocalIterator():
        n, seen = n + row.n, seen + np.array(row.seen)
    idf = (np.log((1 + n) / (1 + seen)) + 0.1).astype(np.float32)

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        texts = [t for t in sorted(group["text"]) if has_letter(t)]
        if not texts:
            return pd.DataFrame({"lang": [], "centroid": [], "reach": []})
        points = _unit(np.stack([_gram_weights(t) for t in texts]) * idf)
        # Start from texts far from each other, then alternate assignment and averaging.
        centres = points[:1]
        while len(centres) < min(clusters, len(points)):
            centres = np.vstack([centres, points[np.argmin((points @ centres.T).max(axis=1))]])
        for _ in range(rounds):
            nearest = (points @ centres.T).argmax(axis=1)
            means = [points[nearest == i].mean(axis=0) for i in range(len(centres)) if (nearest == i).any()]
            centres = _unit(np.stack(means))
        similar = points @ centres.T
        nearest = similar.argmax(axis=1)
        found = [i for i in range(len(centres)) if (nearest == i).any()]
        reach = [float(np.quantile(similar[nearest == i, i], 0.001)) for i in found]
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": [centres[i] for i in found], "reach": reach})

    fitted = sample.groupBy("lang").applyInPandas(cluster, "lang string, centroid array<float>, reach double")
    model = fitted.toPandas().sort_values(["lang", "reach"], ignore_index=True)
    model.attrs["idf"] = idf
    return model


def predict_language(docs: DataFrame, model: pd.DataFrame, text_col: str = "text") -> DataFrame:
    """Add `lang_pred`, `score` and `within_reach`, in place of columns of these names.

    `lang_pred` is the language of the nearest centroid by cosine, which is `score`, from 0
    to 1. `within_reach` is false where even that centroid is farther than its own texts
    are: reject such rows if unknown languages may occur. Null texts and texts without a
    letter are `und`, with score 0, as are all if the model has learned nothing.
    """
    names, reach, idf = model["lang"].tolist(), model["reach"].to_numpy(), model.attrs["idf"]
    centres = np.stack(model["centroid"]).astype(np.float32) if names else None

    @F.pandas_udf("lang string, score double, near boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            if centres is None or not has_letter(text):
                out.append((UNKNOWN, 0.0, False))
                continue
            similar = centres @ _unit(_gram_weights(text) * idf)
            i = int(similar.argmax())
            out.append((names[i], min(1.0, max(0.0, float(similar[i]))), bool(similar[i] >= reach[i])))
        return pd.DataFrame(out, columns=["lang", "score", "near"])

    own = ("lang_pred", "score", "within_reach")
    found = docs.drop(*own).withColumn("_found", nearest(F.col(text_col)))
    names_of: dict[str, Column] = {"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}
    return found.withColumns(names_of | {"within_reach": F.col("_found.near")}).drop("_found")
