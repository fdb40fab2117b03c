"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Search is meet-in-the-middle: every distinct fingerprint emits all variants
within half the allowed distance, and two fingerprints within the whole
distance then share at least one variant. Documents with equal fingerprints
collapse before the search, so large groups of copies cost one fingerprint.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.components import connected_components
from loanscope.llm.storage import saved
from loanscope.llm.text import slices

SEED = 42
_BLOCK = 250_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of one text: a bit is set if set in over half the shingle hashes.

    A-Z count as lower case; shingles are runs of words joined by one blank,
    repeats included. A shorter text is one shingle; a text without words has
    fingerprint zero.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    if len(found) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(found), SEED)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    runs = zip(*(found[i:] for i in range(shingle_words)))
    hashes = np.fromiter((digest(join(run), SEED) for run in runs), np.uint64,
                         len(found) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[i:i + _BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and its ``print`` (the fingerprint's bits as a signed bigint), one row per document."""

    def hashed(batches):
        for batch in batches:
            for part in slices(batch):
                found = np.array([fingerprint(t, shingle_words) for t in part["text"].to_pylist()],
                                 np.uint64)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found.view(np.int64))],
                                                 ["doc_id", "print"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(hashed, "doc_id bigint, print bigint"))


def fingerprint_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``-``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``nodes`` holds distinct fingerprints ``print`` with an id ``node``. All
    fingerprints sharing a variant are within ``max_bits`` of each other, so a
    star around the smallest id keeps every connection without listing pairs.
    A variant is shared by no more fingerprints than the ball has members.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even, so that both halves of a link have the same radius.")
    masks = [sum(1 << b for b in bits) for k in range(max_bits // 2 + 1)
             for bits in combinations(range(64), k)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    ball = nodes.select("node", "print", F.explode(F.lit(signed).cast("array<bigint>")).alias("mask"))
    ball = ball.select("node", "print", F.col("print").bitwiseXOR(F.col("mask")).alias("variant"))
    shared = (ball.groupBy("variant")
              .agg(F.min(F.struct("node", "print")).alias("lo"), F.max(F.struct("node", "print")).alias("hi"),
                   F.count(F.lit(1)).alias("n"))
              .filter("n > 1"))
    shared = saved(shared, "variants")
    inner = (ball.join(shared.filter("n > 2").select("variant", "lo"), "variant")
             .select("lo", F.struct("node", "print").alias("hi")))
    pairs = shared.select("lo", "hi").unionByName(inner)
    near = F.bit_count(F.col("lo.print").bitwiseXOR(F.col("hi.print"))) <= max_bits
    return pairs.filter(near).select(F.col("lo.node").alias("a"), F.col("hi.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked, directly or through others.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 lowercase hex
    digits) and ``component_id``, the smallest ``doc_id`` reachable over links
    of at most ``max_bits`` differing bits. Null and empty texts share the
    fingerprint zero and are linked like any other. Other columns are ignored;
    an empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    nodes = saved(prints.groupBy("print").agg(F.min("doc_id").alias("node")), "nodes")
    parts = connected_components(fingerprint_links(nodes, max_bits))
    classes = (nodes.join(parts, nodes["node"] == parts["vertex"], "left")
               .select("print", F.coalesce("component", "node").alias("component_id")))
    return prints.join(classes, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
