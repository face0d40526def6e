"""Drawing documents that resemble a target: importance resampling on hashed words.

A feature is a run of words; its bucket is a CRC-32 of its text. The distinct words of a
block of texts go into an Aho-Corasick automaton, each between two delimiters and with its
CRC and length as payload. One scan then gives the payload of every word in order, and the
checksum of a run follows from those of its words, without building its text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import scratch, written
from revlens.operators.ids import assign_dense_ids

_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
#: Letters in lower case and digits stay, as do all characters beyond ASCII; the rest delimits.
_TO_WORDS = bytes(b if b in _WORD_BYTES else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: Texts are scanned together up to this many bytes; a longer one is a block of its own.
_BLOCK = 1 << 22
#: The reversed CRC-32 polynomial.
_CRC_POLYNOMIAL = 0xEDB88320


def _zero_byte_tables(doublings: int) -> list[np.ndarray]:
    """Tables [4, 256] that carry a checksum over 1, 2, 4, ... zero bytes, a byte of it at a time."""
    columns = [1 << i for i in range(32)]
    for _ in range(8):
        columns = [(c >> 1) ^ (_CRC_POLYNOMIAL if c & 1 else 0) for c in columns]
    tables = []
    for _ in range(doublings):
        bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
        parts = np.array(columns, np.uint64).reshape(4, 1, 8) * bits.astype(np.uint64)
        tables.append(np.bitwise_xor.reduce(parts, axis=2))
        columns = _over_zeros(np.array(columns, np.uint64), tables[-1]).tolist()
    return tables


def _over_zeros(crcs: np.ndarray, table: np.ndarray) -> np.ndarray:
    pieces = [table[i][(crcs >> np.uint64(8 * i)) & np.uint64(255)] for i in range(4)]
    return pieces[0] ^ pieces[1] ^ pieces[2] ^ pieces[3]


_DOUBLINGS = _zero_byte_tables(32)


def joined_crc(first: np.ndarray, second: np.ndarray, second_length: np.ndarray) -> np.ndarray:
    """CRC-32 of each `first` text followed by the `second`, from their checksums alone."""
    carried, step = first.copy(), 0
    while (second_length >> step).any():
        moved = (second_length >> step) & 1 == 1
        carried[moved] = _over_zeros(carried[moved], _DOUBLINGS[step])
        step += 1
    return carried ^ second


@dataclass
class Features:
    """The features of a block of texts: the text that each is in, and its CRC-32."""

    text: np.ndarray
    crc: np.ndarray
    n_words: np.ndarray


def scan_features(texts: list[bytes], max_words: int) -> Features:
    """All runs of 1 to `max_words` words of each text."""
    block = b" " + b" ".join(t.translate(_TO_WORDS) for t in texts) + b" "
    words = block.split()
    if not words:
        none = np.empty(0, np.int64)
        return Features(none, none, np.zeros(len(texts), np.int64))
    # A word's payload is its place in these two arrays.
    distinct = list(set(words))
    crcs = np.fromiter(map(zlib.crc32, distinct), np.uint64, len(distinct))
    lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i, word in enumerate(distinct):
        # Latin-1 keeps one character for each byte of the UTF-8 text.
        automaton.add_word(f" {word.decode('latin-1')} ", i)
    automaton.make_automaton()
    found = np.fromiter(chain.from_iterable(automaton.iter(block.decode("latin-1"))), np.int64).reshape(-1, 2)
    length, crc = lengths[found[:, 1]], crcs[found[:, 1]]
    ends = np.cumsum([len(t) + 1 for t in texts])
    text = np.searchsorted(ends, found[:, 0], side="left")
    blank = np.full(len(crc), zlib.crc32(b" "), np.uint64)
    led = joined_crc(blank, crc, length) if max_words > 1 else crc
    runs, owners, last = [crc], [text], crc
    for n in range(2, max_words + 1):
        last = joined_crc(last[:-1], led[n - 1 :], length[n - 1 :] + 1)
        inside = text[: len(last)] == text[n - 1 :]
        runs.append(last[inside])
        owners.append(text[: len(last)][inside])
    return Features(np.concatenate(owners), np.concatenate(runs), np.bincount(text, minlength=len(texts)))


def _blocks(texts: pd.Series) -> Iterator[tuple[int, list[bytes]]]:
    start, block, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if block and size + len(data) > _BLOCK:
            yield start, block
            start, block, size = i, [], 0
        block.append(data)
        size += len(data)
    if block:
        yield start, block


def bucket_counts(texts: DataFrame, buckets: int, max_words: int, text_col: str = "text") -> np.ndarray:
    """How many features of all texts are in each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, block in _blocks(batch[text_col]):
                found = scan_features(block, max_words).crc.astype(np.int64) % buckets
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counts = texts.select(text_col).mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in counts.toLocalIterator():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A bucket's gain: 1000 times the logarithm of how much likelier it is in the target, rounded down.

    Every bucket counts once more than it was seen, so none has a chance of zero.
    """
    s, t, buckets = corpus.astype(float), target.astype(float), len(corpus)
    likelier = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(likelier)).astype(np.int64)


def resample_documents(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    buckets: int = 10_000,
    max_words: int = 1,
    min_words: int = 20,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw `percent` of the documents without replacement, likelier the more they resemble `target`.

    Returns every document's id, `n_features`, `weight` (the sum of its features' gains),
    `score` (the weight and noise that the seed and the id fix) and `rank`: 1, 2, ... by
    falling score among the documents drawn, equal scores by id; null if not drawn. Only
    documents with at least `min_words` words take part and count for `percent`.

    Null and empty texts have no features and weight 0. An empty target draws documents of
    rare features. A repeated id has the same noise each time. Other columns are not read.
    Only the counts of the buckets reach the driver, whatever the size of the corpus.
    """
    gains = bucket_gains(
        bucket_counts(docs, buckets, max_words, text_col), bucket_counts(target, buckets, max_words, text_col)
    )

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, block in _blocks(batch["text"]):
                found = scan_features(block, max_words)
                gain = gains[found.crc.astype(np.int64) % buckets]
                yield pd.DataFrame(
                    {
                        "id": batch["id"].iloc[start : start + len(block)],
                        "n_features": np.bincount(found.text, minlength=len(block)),
                        # Sums of whole numbers are exact in doubles up to 2^53.
                        "weight": np.bincount(found.text, gain, minlength=len(block)).astype(np.int64),
                        "n_words": found.n_words,
                    }
                )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    weighed = source.mapInPandas(weigh, f"id {kind}, n_features long, weight long, n_words long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    folder = scratch(docs, "resampling")
    scored = written(weighed.withColumn("score", F.col("weight") + noise), f"{folder}/scored")

    taking_part = scored.where(F.col("n_words") >= min_words)
    drawn = taking_part.count() * percent // 100
    ranked = assign_dense_ids(taking_part.withColumn("order", F.struct(-F.col("score"), "id")), "order", "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("order")
    others = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
