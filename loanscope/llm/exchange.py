"""Finding what several groups of documents have in common, with packed hashes.

Documents are dealt into groups of a few megabytes of text. A group sends the
sorted distinct hashes of its content as binary blocks, one for each bucket of
the hash space, and gets back which of them another group sent too. Content
that repeats inside a group travels once, so a large set of copies costs one
entry a group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 8_000_000
FLAGS = "group bigint, bucket bigint, flags binary"


def grouped(docs: DataFrame, share: float = 1.0) -> tuple[DataFrame, int]:
    """``doc_id``, ``text`` and ``group`` of each document, and the number of groups.

    Groups hold ``share`` times ``GROUP_BYTES`` of text on average.
    """
    own = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = own.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    groups = max(1, math.ceil(size / (share * GROUP_BYTES)))
    return own.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups))), groups


def in_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's share of sorted hashes begins (one more than buckets)."""
    edges = [-(-(b << 64) // buckets) for b in range(buckets)]
    return np.append(np.searchsorted(hashes, np.array(edges, np.uint64)), len(hashes))


def blocks(group: int, hashes: np.ndarray, buckets: int, weights: np.ndarray | None = None) -> pa.Table:
    """A group's sorted distinct hashes, shortened to 32 bits beside the bucket's number.

    ``weights``, if given, go along as 16-bit numbers, larger ones as the largest of these.
    """
    at = in_buckets(hashes, buckets)
    filled = np.flatnonzero(np.diff(at))
    short = hashes.astype(np.uint32)
    sent = pa.table({"group": pa.array(np.full(len(filled), group)), "bucket": pa.array(filled),
                     "hashes": pa.array([short[at[b]:at[b + 1]].tobytes() for b in filled], pa.binary())})
    if weights is None:
        return sent
    small = np.minimum(weights, 65535).astype(np.uint16)
    return sent.append_column("weights", pa.array([small[at[b]:at[b + 1]].tobytes() for b in filled], pa.binary()))


def met_elsewhere(sent: DataFrame, heavy: int | None = None) -> DataFrame:
    """For every block, a bit for each hash that at least one other group sent too.

    With ``heavy``, as many bits follow for the hashes whose weights sum up to more than that.
    """

    def compare(table: pa.Table) -> pa.Table:
        own = [np.frombuffer(b, np.uint32) for b in table["hashes"].to_pylist()]
        sizes = [len(o) for o in own]
        _, back, counts = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        flags = np.split(counts[back] > 1, np.cumsum(sizes)[:-1])
        if heavy is not None:
            weights = np.frombuffer(b"".join(table["weights"].to_pylist()), np.uint16)
            much = np.split((np.bincount(back, weights) > heavy)[back], np.cumsum(sizes)[:-1])
            flags = [np.concatenate(f) for f in zip(flags, much)]
        return pa.table({"group": table["group"], "bucket": table["bucket"],
                         "flags": pa.array([np.packbits(f).tobytes() for f in flags], pa.binary())})

    return sent.groupBy("bucket").applyInArrow(compare, FLAGS)


def flagged(hashes: np.ndarray, answers: pa.Table, buckets: int, kinds: int = 1) -> np.ndarray:
    """The answers to a group's blocks as one mask over its sorted distinct hashes, or as ``kinds`` masks."""
    at, mask = in_buckets(hashes, buckets), np.zeros((kinds, len(hashes)), bool)
    for b, flags in zip(answers["bucket"].to_pylist(), answers["flags"].to_pylist()):
        size = at[b + 1] - at[b]
        mask[:, at[b]:at[b + 1]] = np.unpackbits(np.frombuffer(flags, np.uint8), count=kinds * size).reshape(kinds, size)
    return mask[0] if kinds == 1 else mask
