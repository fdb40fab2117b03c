"""Best-fit packing of documents into fixed-length token sequences, merged up a tree.

Documents are cut into pieces no longer than a sequence, and pieces are dealt
into groups that one task packs by best fit. Best fit leaves a group at most
one sequence that is not over half full; it and the group's emptiest other one
become items of the next round, where several groups meet, until one group is
left. All other sequences are final as soon as they are packed, so what moves
up the tree is two rows a group.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.storage import saved
from loanscope.llm.text import slices
from loanscope.llm.tokens import encoder

GROUP_ITEMS = 50_000
FAN_IN = 64


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, largest items first, each into the fullest bin that takes it.

    Bins are numbered from 0. Free room is a small integer, so open bins are
    stacks by room and a bit mask tells which stacks have any.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask = n_bins = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = mask >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            b = open_bins[room].pop()
            if not open_bins[room]:
                mask ^= 1 << room
        else:
            b, room, n_bins = n_bins, capacity, n_bins + 1
        bins[i], offsets[i] = b, capacity - room
        if room > size:
            open_bins[room - size].append(b)
            mask |= 1 << (room - size)
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Cut each document's token ids, closed by ``end_id``, into pieces of ``capacity`` ids.

    Only documents that are longer are cut, and only their first piece may be
    shorter. ``ids_crc32`` covers a piece's ids as little-endian unsigned 32-bit
    integers.
    """

    def cut(batches):
        for batch in batches:
            for part in slices(batch):
                ids, at = encoder(tokenizer).encode(part["text"])
                rows = []
                for row, doc in enumerate(part["doc_id"].to_pylist()):
                    own = np.append(ids[at[row]:at[row + 1]], end_id).astype("<u4")
                    edges = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                    rows += [(doc, k, a, b - a, zlib.crc32(own[a:b].tobytes()))
                             for k, (a, b) in enumerate(zip(edges, edges[1:]))]
                columns = zip(*rows)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"))


def _merged(bins: DataFrame, groups: int, capacity: int) -> DataFrame:
    """Place each carried bin inside a root bin of its merged group; the group's last two stay open."""

    def merge(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values(["fill", "bin"], ascending=[False, True], ignore_index=True)
        put, offset = best_fit(table["fill"].to_numpy(), capacity)
        first = table.groupby(put)["bin"].first()
        fill = table.groupby(put)["fill"].sum()
        last = set(fill.sort_values(kind="stable").index[:2])
        return pd.DataFrame({"bin": table["bin"], "root": first.loc[put].to_numpy(), "offset": offset,
                             "fill": fill.loc[put].to_numpy(), "open": [p in last for p in put],
                             "group": table["group"] // FAN_IN})

    keyed = bins.withColumn("above", F.floor(F.col("group") / FAN_IN))
    return keyed.groupBy("above").applyInPandas(
        lambda t: merge(t), "bin bigint, root bigint, offset bigint, fill bigint, open boolean, group bigint")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Assign every token of every document to a place in a sequence of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``; the pieces of a sequence fill it
    from 0 without gaps. A null or empty text is the end id alone. Other columns
    are ignored; an empty table gives an empty result.
    """
    pieces = saved(token_pieces(docs, tokenizer, capacity, end_id), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_ITEMS))

    def pack(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        put, offset = best_fit(table["length"].to_numpy(), capacity)
        fill = np.bincount(put, weights=table["length"]).astype(np.int64)
        last = np.zeros(len(fill), bool)
        last[np.argsort(fill, kind="stable")[:2]] = True
        return table.assign(sequence_id=table["group"] * (1 << 32) + put, offset=offset,
                            fill=fill[put], open=last[put])

    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("group")
    packed = pieces.select("*", group).groupBy("group").applyInPandas(
        pack, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, group bigint, "
              "sequence_id bigint, offset bigint, fill bigint, open boolean")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    if groups == 1:
        return packed.select(columns)
    packed = saved(packed, "packed")
    level = packed.filter("open").select(F.col("sequence_id").alias("bin"), "fill", "group").distinct()
    placed = None
    while groups > 1:
        merged = saved(_merged(level, groups, capacity), "merged")
        step = merged.select("bin", "root", F.col("offset").alias("shift"))
        if placed is None:
            placed = step
        else:
            up = step.select(F.col("bin").alias("root"), F.col("root").alias("top"), F.col("shift").alias("more"))
            placed = placed.join(up, "root", "left").select(
                "bin", F.coalesce("top", "root").alias("root"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift"))
        level = merged.filter("open").select(F.col("root").alias("bin"), "fill", "group").distinct()
        groups = -(-groups // FAN_IN)
    return packed.join(placed, packed["sequence_id"] == placed["bin"], "left").select(
        *columns[:5], F.coalesce("root", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))
