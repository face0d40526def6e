"""Picking the rows of a large table that a join can match, before anything is shuffled."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that one task sets together, and the most that a filter has: 128 MB.
_PART_BITS, _MOST_BITS = 1 << 20, 1 << 30


class HashFilter:
    """A test for hashes that is true for all of a set and for few others.

    It has a bit for each value of a hash, 64 to 128 for each member; beyond 16 million members
    its size stays at 128 MB and more others pass. Each task sets a part of the filter, so
    the members themselves never reach the driver.
    """

    def __init__(self, hashes: DataFrame):
        """`hashes` has one column of longs, which must be well mixed."""
        hashes = hashes.toDF("hash")
        self.bits = bits = min(_MOST_BITS, max(_PART_BITS, 1 << (64 * hashes.count()).bit_length()))

        def set_bits(rows: pd.DataFrame) -> pd.DataFrame:
            part = np.zeros(_PART_BITS, bool)
            part[rows["at"].to_numpy() % _PART_BITS] = True
            packed = np.packbits(part, bitorder="little").tobytes()
            return pd.DataFrame({"part": [rows["at"].iloc[0] // _PART_BITS], "bits": [packed]})

        at = F.pmod("hash", F.lit(bits)).alias("at")
        placed = hashes.select(at).distinct().groupBy(F.floor(F.col("at") / _PART_BITS))
        table = np.zeros(bits // 8, np.uint8)
        for row in placed.applyInPandas(set_bits, "part long, bits binary").toLocalIterator():
            table[row.part * _PART_BITS // 8 : (row.part + 1) * _PART_BITS // 8] = np.frombuffer(row.bits, np.uint8)
        self.table = hashes.sparkSession.sparkContext.broadcast(table)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        where = hashes.astype(np.uint64, copy=False) & np.uint64(self.bits - 1)
        return (self.table.value[where >> np.uint64(3)] >> (where & np.uint64(7)).astype(np.uint8)) & 1 == 1


def key_filter(keys: DataFrame) -> HashFilter:
    """A filter for the `xxhash64` of every value of the only column of `keys`, a long."""
    return HashFilter(keys.toDF("key").where("key is not null").select(F.xxhash64("key")))


def likely_among(keys: DataFrame | HashFilter) -> Callable[[Column], Column]:
    """A test that is true for every value of the only column of `keys`, a long, and for few
    others (see `HashFilter`). Nulls pass not. A filter made by `key_filter` will do for the keys.

    The test runs in a Python worker. A step that has one anyway should ask the filter itself,
    as each task would hold two workers otherwise."""
    members = keys if isinstance(keys, HashFilter) else key_filter(keys)

    @F.pandas_udf("boolean")
    def known(hashes: pd.Series) -> pd.Series:
        return pd.Series(members.holds(hashes.to_numpy().view(np.uint64)))

    return lambda key: key.isNotNull() & known(F.xxhash64(key))
