"""Joins of whole texts with tables of keys that leave most texts where they are.

A small table of keys is broadcast. A large one is joined by shuffle, but a bitmap of its keys
first tells which texts can have a partner at all, and only those move.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of three numbers at most that are broadcast to save a shuffle of texts: 24 MB. Larger tables are joined by shuffle.
BROADCAST_ROWS = 1_000_000
#: 64-bit words of a key filter: 16 MB.
FILTER_WORDS = 1 << 21


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """``rows``, a written table of a few numbers a row, to be broadcast if it has at most ``BROADCAST_ROWS``."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def key_filter(keys: DataFrame, column: str) -> Broadcast:
    """A bitmap of fixed size that has the bit of every 64-bit key. Other keys may share a bit, so exact joins follow it.

    It keeps most rows without a partner from being written and shuffled. With very many keys it lets all pass.
    """
    word = F.shiftright(column, 6).bitwiseAND(F.lit(FILTER_WORDS - 1)).alias("word")
    bit = F.expr(f"shiftleft(1L, cast(`{column}` & 63 as int))")
    found = keys.groupBy(word).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(FILTER_WORDS, np.uint64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(words)


def may_hold(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit key may be one of a key filter."""
    return (words[(keys >> np.uint64(6)).astype(np.int64) & (FILTER_WORDS - 1)] >> (keys & np.uint64(63)) & np.uint64(1)).astype(bool)


def join_keys(rows: DataFrame, keys: DataFrame, on: list[str], how: str = "inner", entries: Column | None = None) -> DataFrame:
    """``rows`` joined with ``keys``, a written table; ``how`` is inner or left.

    The first column of ``on`` is a 64-bit hash without nulls. ``entries`` counts the numbers of a key's row in threes, 1 by default.
    """
    size = keys.agg(F.sum(F.lit(1) if entries is None else entries)).first()[0] or 0
    if size <= BROADCAST_ROWS:
        return rows.join(F.broadcast(keys), on, how)
    wanted = key_filter(keys, on[0])

    @F.arrow_udf("boolean")
    def may_match(key: pa.Array) -> pa.Array:
        return pa.array(may_hold(wanted.value, key.to_numpy(zero_copy_only=False).view(np.uint64)))

    met = rows.where(may_match(on[0])).join(keys, on, how)
    return met if how == "inner" else met.unionByName(rows.where(~may_match(on[0])), allowMissingColumns=True)
