"""Removal of long byte strings that occur more than once, by column-wise suffix sorting.

Any string of the full length holds one content-chosen anchor: the smallest
hash among its inner strings of half that length. Equal strings have equal
anchors at equal places, so only the surroundings of anchors that occur twice
can hold a repeat. Those surroundings, lined up at their anchors, are sorted
together one column at a time from right to left: each round puts one more
symbol in front of every suffix, which updates their order, the transform of
the collection (the column read in that order) and the lengths of common
prefixes. A start is repeated where a neighbour shares the full length.

A passage that very many documents share gives one anchor very many
surroundings. Strings at such anchors are compared by 64-bit hashes instead,
which are dealt out one by one, so no task has to hold them together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanscope.llm.exchange import blocks, flagged, grouped, in_buckets, met_elsewhere
from loanscope.llm.text import mixed, slices, span_hashes, utf8

RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, removed array<struct<start:int,end:int>>, kept binary"
SLICE_BYTES = 1_000_000  # every byte of a slice takes some hundred bytes of working memory
_PAD = 256


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` values, in time that does not depend on the width."""
    size = -(-len(values) // width) * width
    padded = np.full(size, np.iinfo(np.uint64).max)
    padded[:len(values)] = values
    square = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(square, axis=1).ravel()
    back = np.minimum.accumulate(square[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def _anchors(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of all anchors of strings that lie within one text."""
    inner, span = length // 2, length - length // 2 + 1
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    begin = np.arange(len(data) - inner + 1)
    hashes = span_hashes(data, begin, begin + inner)
    low = np.uint64((1 << int(len(data)).bit_length()) - 1)
    # The place in the low bits makes the leftmost of equal hashes the least.
    least = _sliding_least((hashes & ~low) | begin.astype(np.uint64), span) & low
    doc = np.searchsorted(at, np.arange(len(least)), side="right")
    least = least[np.arange(len(least)) + length <= at[np.minimum(doc, len(at) - 1)]]
    places = np.unique(least[np.append(True, least[1:] != least[:-1])]).astype(np.int64) if len(least) else least.astype(np.int64)
    return places, mixed(hashes[places])  # anchors are small hashes: mixed anew, they fill all buckets alike


def _string_hashes(data: np.ndarray, at: np.ndarray, length: int, near: np.ndarray | None = None):
    """Starts and hashes of all strings that lie within one text, or of those that hold a place of ``near``."""
    wanted = np.arange(len(data)) + length <= np.repeat(at[1:], np.diff(at))
    if near is not None:
        edges = np.zeros(len(data) + 1, np.int64)
        np.add.at(edges, np.maximum(near - (length - length // 2), 0), 1)
        np.add.at(edges, near + 1, -1)
        wanted &= np.cumsum(edges[:-1]) > 0
    starts = np.flatnonzero(wanted)
    return starts, span_hashes(data, starts, starts + length)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes are among the sorted ``known`` ones; a table of their low bits rules out most at once."""
    low = np.uint64((1 << 20) - 1)
    seen = np.zeros(1 << 20, bool)
    seen[known & low] = True
    maybe = np.flatnonzero(seen[values & low])
    i = np.minimum(np.searchsorted(known, values[maybe]), len(known) - 1)
    out = np.zeros(len(values), bool)
    out[maybe] = known[i] == values[maybe]
    return out


def _surroundings(table: pa.Table, length: int):
    """For each slice: rows before it, bytes, text offsets, and every anchor's place, hash and surroundings.

    The surroundings hold every string of ``length`` bytes that has the anchor;
    they end with the text. ``piece`` is a hash of their content and shape.
    """
    row = 0
    for part in slices(table, most=SLICE_BYTES):
        data, at = utf8(part["text"])
        places, hashes = _anchors(data, at, length)
        doc = np.searchsorted(at, places, side="right") - 1
        left = np.maximum(places - (length - length // 2), at[doc])
        right = np.minimum(places + length, at[doc + 1])
        shape = (places - left).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        piece = span_hashes(data, left, right) ^ shape
        yield row, data, at, places, hashes, left, right, piece
        row += len(at) - 1


def repeated_columns(by_column: np.ndarray, length: int, columns: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last column at which a row's string of ``length`` symbols also starts, there, in another row.

    ``by_column`` holds aligned symbol strings, one line for each of their columns
    (``256`` where a text has ended); only the first ``columns`` columns count as starts. Rows without such
    a column get -1. Suffixes are sorted together by inserting one symbol of
    every row per round, right to left.
    """
    width, n = by_column.shape
    first, last = np.full(n, -1), np.full(n, -1)
    order = np.arange(n)
    common = np.zeros(n, np.int16)  # common prefix of each suffix and the one before it
    levels = max(1, int(n).bit_length())
    for column in range(width - 1, -1, -1):
        transform = by_column[column][order]
        moved = np.argsort(transform, kind="stable")
        symbols = transform[moved]
        same = np.zeros(n, bool)
        same[1:] = (symbols[1:] == symbols[:-1]) & (symbols[1:] != _PAD)
        # The new common prefix spans the least old one between the two suffixes' old places.
        lo, hi = moved[:-1][same[1:]] + 1, moved[1:][same[1:]]
        gap = hi - lo + 1
        least = common[hi].copy()
        table, step = common, 1
        for _ in range(levels):
            now = (gap >= step) & (gap < 2 * step)
            if now.any():
                least[now] = np.minimum(table[lo[now]], table[hi[now] - step + 1])
            if not (gap >= 2 * step).any():
                break
            table = np.minimum(table[:-step], table[step:]) if len(table) > step else table
            step *= 2
        common = np.zeros(n, np.int16)
        common[same] = least + 1
        order = order[moved]
        if column < columns:
            long = common >= length
            long[:-1] |= long[1:].copy()
            found = order[long]
            first[found] = column
            last[found] = np.where(last[found] < 0, column, last[found])
    return first, last


def remove_repeated_strings(docs: DataFrame, length: int = 400, most_surroundings: int = 2000) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes (null: empty) and strings never cross documents.
    Overlapping repeats count, every occurrence goes, and strings are judged on
    the input. Returns one row per document: ``doc_id``, ``n_bytes``,
    ``n_removed``, the ``removed`` maximal byte spans (end exclusive) and the
    ``kept`` bytes, which may begin inside a character. Other columns are
    ignored; texts shorter than ``length`` are kept whole. Anchors with more than
    ``most_surroundings`` different surroundings are compared by hashes; the
    result is the same.
    """
    own, groups = grouped(docs, share=0.5)
    reach = length - length // 2
    width = reach + length

    def send(table: pa.Table) -> pa.Table:
        found = [(s[4], s[7]) for s in _surroundings(table, length)]
        hashes, pieces = (np.concatenate(f) for f in zip(*found))
        hashes, different = np.unique(hashes[np.unique(pieces, return_index=True)[1]], return_counts=True)
        return blocks(table["group"][0].as_py(), hashes, groups, different)

    def send_surroundings(table: pa.Table, answers: pa.Table) -> pa.Table:
        names = ["group", "bucket", "pieces", "origins", "sizes", "twice", "content", "strings", "again"]
        kinds = [pa.int64(), pa.int64()] + [pa.binary()] * 7
        parts = list(_surroundings(table, length)) if table.num_rows else []
        if not sum(len(p[3]) for p in parts):
            return pa.table([pa.array([], k) for k in kinds], names=names)
        places = np.concatenate([p[3] for p in parts])
        of = np.repeat(np.arange(len(parts)), [len(p[3]) for p in parts])
        hashes, left, right, piece = (np.concatenate([p[i] for p in parts]) for i in (4, 5, 6, 7))
        distinct, back, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        elsewhere, heavy = flagged(distinct, answers, groups, kinds=2)
        wanted, heavy = ((elsewhere | (counts > 1)) & ~heavy)[back], heavy[back]
        strings, again = np.unique(np.concatenate(
            [_string_hashes(p[1], p[2], length, places[heavy & (of == i)])[1] for i, p in enumerate(parts)]
            if heavy.any() else [np.zeros(0, np.uint64)]), return_counts=True)
        strings_at = in_buckets(strings, groups)
        _, one, times = np.unique(piece[wanted], return_index=True, return_counts=True)
        chosen = np.flatnonzero(wanted)[one]
        order = np.argsort(hashes[chosen], kind="stable")
        chosen, times = chosen[order], times[order]
        at = in_buckets(hashes[chosen], groups)
        rows = []
        for b in np.flatnonzero(np.diff(at) + np.diff(strings_at)):
            c, s = chosen[at[b]:at[b + 1]], slice(strings_at[b], strings_at[b + 1])
            rows.append((table["group"][0].as_py(), b, piece[c].tobytes(), (places[c] - left[c]).astype(np.int32).tobytes(),
                         (right[c] - left[c]).astype(np.int32).tobytes(), (times[at[b]:at[b + 1]] > 1).tobytes(),
                         b"".join(parts[of[i]][1][left[i]:right[i]].tobytes() for i in c),
                         strings[s].tobytes(), (again[s] > 1).tobytes()))
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else
                        [pa.array([], k) for k in kinds], names=names)

    def sort_columns(table: pa.Table) -> pa.Table:
        joined = {n: np.frombuffer(b"".join(table[n].to_pylist()), t) for n, t in
                  (("pieces", np.uint64), ("origins", np.int32), ("sizes", np.int32), ("twice", bool),
                   ("strings", np.uint64), ("again", bool))}
        sizes, shift = joined["sizes"], reach - joined["origins"]
        counts = [len(p) // 8 for p in table["pieces"].to_pylist()]
        by_column, done = np.full((width, len(sizes)), _PAD, np.uint16), 0
        for cell, n in zip(table["content"], counts):  # read in place: a shared passage can make this large
            content, begin = np.frombuffer(cell.as_buffer(), np.uint8), 0
            for i in range(done, done + n):
                by_column[shift[i]:shift[i] + sizes[i], i] = content[begin:begin + sizes[i]]
                begin += sizes[i]
            done += n
        first, last = repeated_columns(by_column, length, reach + 1)
        twice = joined["twice"]
        first = np.where(twice, shift, first)
        last = np.where(twice, np.minimum(reach, shift + sizes - length), last)
        # As offsets from the anchor: where the repeated stretch begins and ends.
        edges = np.stack([first - reach, last - reach + length], axis=1).astype(np.int32)
        _, back, senders = np.unique(joined["strings"], return_inverse=True, return_counts=True)
        repeated = joined["again"] | (senders > 1)[back]
        out, a, b = [], 0, 0
        for group, n, m in zip(table["group"].to_pylist(), counts, (len(s) // 8 for s in table["strings"].to_pylist())):
            hit = first[a:a + n] >= 0
            out.append((group, joined["pieces"][a:a + n][hit].tobytes(), edges[a:a + n][hit].tobytes(),
                        joined["strings"][b:b + m][repeated[b:b + m]].tobytes()))
            a, b = a + n, b + m
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                        names=["group", "pieces", "edges", "strings"])

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        pieces = np.frombuffer(b"".join(answers["pieces"].to_pylist()), np.uint64)
        edges = np.frombuffer(b"".join(answers["edges"].to_pylist()), np.int32).reshape(-1, 2)
        order = np.argsort(pieces)
        pieces, edges = pieces[order], edges[order]
        strings = np.unique(np.frombuffer(b"".join(answers["strings"].to_pylist()), np.uint64))
        names, rows = table["doc_id"].to_pylist(), []
        for row, data, at, places, _, _, _, piece in _surroundings(table, length):
            depth = np.zeros(len(data) + 1, np.int64)
            if len(pieces) and len(piece):
                i = np.minimum(np.searchsorted(pieces, piece), len(pieces) - 1)
                hit = pieces[i] == piece
                np.add.at(depth, places[hit] + edges[i[hit], 0], 1)
                np.add.at(depth, places[hit] + edges[i[hit], 1], -1)
            if len(strings):
                starts, hashes = _string_hashes(data, at, length)
                starts = starts[_among(hashes, strings)]
                depth[:-1] += np.bincount(starts, minlength=len(data))
                depth += np.bincount(starts + length, minlength=len(data) + 1) * -1
            gone = np.cumsum(depth[:-1]) > 0
            for k in range(len(at) - 1):
                own_gone, text = gone[at[k]:at[k + 1]], data[at[k]:at[k + 1]]
                turns = np.flatnonzero(np.diff(np.concatenate([[0], own_gone, [0]]))).tolist()
                rows.append((names[row + k], len(text), int(own_gone.sum()),
                             [{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2])],
                             text[~own_gone].tobytes()))
        kinds = [pa.int64(), pa.int64(), pa.int64(),
                 pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.binary()]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else
                        [pa.array([], k) for k in kinds], names=["doc_id", "n_bytes", "n_removed", "removed", "kept"])

    answers = met_elsewhere(own.groupBy("group").applyInArrow(
        send, "group bigint, bucket bigint, hashes binary, weights binary"), heavy=most_surroundings)
    found = (own.groupBy("group").cogroup(answers.groupBy("group"))
             .applyInArrow(send_surroundings, "group bigint, bucket bigint, pieces binary, origins binary, "
                                              "sizes binary, twice binary, content binary, strings binary, again binary")
             .groupBy("bucket").applyInArrow(sort_columns, "group bigint, pieces binary, edges binary, strings binary"))
    return own.groupBy("group").cogroup(found.groupBy("group")).applyInArrow(remove, RESULT)
