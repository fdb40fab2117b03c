"""Removal of word windows that repeat an earlier one.

Every window of a fixed number of words gets a Rabin-Karp hash. Windows are
counted in two steps: short hashes of all of them tell which may repeat, and
those are compared in full to find the first document that holds each. All
repeated windows merge into maximal removal intervals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanscope.llm.exchange import blocks, flagged, grouped, in_buckets, met_elsewhere
from loanscope.llm.text import covered, slices, span_hashes, utf8, words

RESULT = ("doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start:int,end:int>>, kept string")


def window_hashes(table: pa.Table, width: int):
    """Hash, document row and first word of every window of a table, in order."""
    parts, row = [], 0
    for part in slices(table):
        data, at = utf8(part["text"])
        starts, ends, first = words(data, at)
        doc = np.repeat(np.arange(len(at) - 1), np.diff(first))
        begin = np.flatnonzero(np.arange(len(doc)) + width <= first[doc + 1]) if len(doc) else np.zeros(0, np.int64)
        hashes = span_hashes(span_hashes(data, starts, ends), begin, begin + width)
        parts.append((hashes, doc[begin] + row, begin - first[doc[begin]]))
        row += len(at) - 1
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(p) for p in zip(*parts))


def _transposed(values: np.ndarray) -> bytes:
    """64-bit values byte by byte: the leading zeros of small ones then compress away."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _restored(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def remove_repeated_windows(docs: DataFrame, width: int = 20) -> DataFrame:
    """Remove every word covered by a window that also starts earlier.

    A window is ``width`` consecutive words (split at ASCII white space) of one
    document; earlier means a smaller ``doc_id`` or an earlier start in the same
    document. Windows are judged on the input, so removals do not cascade.
    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, the
    ``removed`` word intervals (end exclusive) and the ``kept`` words joined by
    single blanks. Null texts have no words; documents shorter than a window
    are kept whole; other columns are ignored.
    """
    own, groups = grouped(docs)

    def ordered(table):
        return table.sort_by("doc_id")

    def send(table: pa.Table) -> pa.Table:
        return blocks(table["group"][0].as_py(), np.unique(window_hashes(table, width)[0]), groups)

    def send_in_full(table: pa.Table, answers: pa.Table) -> pa.Table:
        empty = {"group": pa.array([], pa.int64()), "bucket": pa.array([], pa.int64()),
                 "hashes": pa.array([], pa.binary()), "docs": pa.array([], pa.binary())}
        if not table.num_rows or not answers.num_rows:
            return pa.table(empty)
        table = ordered(table)
        hashes, doc, _ = window_hashes(table, width)
        hashes, first = np.unique(hashes, return_index=True)
        kept = flagged(hashes, answers, groups)
        hashes, names = hashes[kept], table["doc_id"].to_numpy()[doc[first[kept]]]
        at = in_buckets(hashes, groups)
        filled = np.flatnonzero(np.diff(at))
        return pa.table({"group": pa.array(np.full(len(filled), table["group"][0].as_py())), "bucket": pa.array(filled),
                         "hashes": pa.array([hashes[at[b]:at[b + 1]].tobytes() for b in filled], pa.binary()),
                         "docs": pa.array([_transposed(names[at[b]:at[b + 1]]) for b in filled], pa.binary())})

    def find_later(table: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(b, np.uint64) for b in table["hashes"].to_pylist()]
        names = np.concatenate([_restored(b) for b in table["docs"].to_pylist()])
        source = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        whole = np.concatenate(hashes)
        order = np.lexsort((names, whole))
        later = np.zeros(len(whole), bool)
        later[order[1:]] = whole[order[1:]] == whole[order[:-1]]
        return pa.table({"group": table["group"], "hashes": pa.array(
            [h[later[source == i]].tobytes() for i, h in enumerate(hashes)], pa.binary())})

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = ordered(table)
        hashes, doc, begin = window_hashes(table, width)
        seen = np.ones(len(hashes), bool)
        seen[np.unique(hashes, return_index=True)[1]] = False
        elsewhere = np.frombuffer(b"".join(answers["hashes"].to_pylist()), np.uint64)
        marks = seen | np.isin(hashes, elsewhere)
        doc, begin = doc[marks], begin[marks]
        edges = np.searchsorted(doc, np.arange(table.num_rows + 1))
        rows = []
        for i, (name, text) in enumerate(zip(table["doc_id"].to_pylist(), table["text"].to_pylist())):
            found = (text or "").encode().split()
            gone, spans = np.zeros(len(found), bool), []
            if edges[i + 1] > edges[i]:
                gone[begin[edges[i]:edges[i + 1]]] = True
                gone = covered(gone, width)
                turns = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))).tolist()
                spans = [{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2])]
                kept = [w for w, g in zip(found, gone.tolist()) if not g]
            else:
                kept = found
            rows.append((name, len(found), len(found) - len(kept), spans, b" ".join(kept).decode()))
        kinds = [pa.int64(), pa.int64(), pa.int64(),
                 pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.string()]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else
                        [pa.array([], k) for k in kinds],
                        names=["doc_id", "n_words", "n_removed", "removed", "kept"])

    answers = met_elsewhere(own.groupBy("group").applyInArrow(
        send, "group bigint, bucket bigint, hashes binary"))
    later = (own.groupBy("group").cogroup(answers.groupBy("group"))
             .applyInArrow(send_in_full, "group bigint, bucket bigint, hashes binary, docs binary")
             .groupBy("bucket").applyInArrow(find_later, "group bigint, hashes binary"))
    return own.groupBy("group").cogroup(later.groupBy("group")).applyInArrow(remove, RESULT)
