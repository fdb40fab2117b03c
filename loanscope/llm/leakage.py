"""Benchmark passages in documents, reworded ones included, by latent semantic retrieval.

Passages of a few dozen words become TF-IDF vectors over the benchmark's
vocabulary. A randomised singular value decomposition, summed up over all
passages in one distributed pass, gives the strongest latent directions. They
are what any text shares, so vectors are compared with those directions scaled
down by their strength. Long items are cut into pieces of a passage's length for
this, since no single passage is close to all of a long item. An item that many documents hold makes its own words
common and becomes a latent direction itself, and some items have common words only. So texts with enough of
an item's rarest words close together are candidates too, however common those are. Candidates are then
checked word by word: the longest common subsequence with the item, and with
the item's answer, must cover most of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.text import slices, span_hashes, utf8, words

STEP = 16
MOST_HITS = 2_000_000
BLOCK_ITEMS = 5000
DIRECTIONS = 32
SPARE_DIRECTIONS = 8
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_INNER = np.zeros(256, bool)
_INNER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SUMS = "direction int, sums binary"


@dataclass(frozen=True)
class Item:
    """A benchmark item: its words as vocabulary indexes, and where its answer begins among them."""

    item_id: int
    words: np.ndarray
    answer: int


def _word_hashes(data, at):
    starts, ends, first = words(data, at, _INNER)
    return span_hashes(_LOWER[data], starts, ends), first


def _indexes(hashes, vocabulary):
    """Index of each word in the sorted vocabulary, -1 if absent."""
    i = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[i] == hashes, i, -1)


def read_items(rows: list[tuple[int, str | None]]) -> tuple[list[Item], np.ndarray]:
    """Items with any word, and the sorted hashes of all their words.

    An item's answer is its last line or, in an item of one line, its last
    sentence; an answer under three words counts as the last three.
    """
    found = []
    for item_id, text in rows:
        raw = (text or "").encode()
        hashes, _ = _word_hashes(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
        if len(hashes):
            body = (text or "").rstrip().rstrip(".?!")
            cut = max(body.rfind("\n"), -1)
            cut = cut if cut >= 0 else max(body.rfind(". "), body.rfind("? "), body.rfind("! "))
            head = body[:cut + 1].encode()
            before = len(_word_hashes(np.frombuffer(head, np.uint8), np.array([0, len(head)]))[0]) if head else 0
            found.append((item_id, hashes, max(0, min(before, len(hashes) - 3))))
    vocabulary = np.unique(np.concatenate([h for _, h, _ in found])) if found else np.zeros(0, np.uint64)
    return [Item(i, np.searchsorted(vocabulary, h), a) for i, h, a in found], vocabulary


def _slices_of_terms(batches, vocabulary):
    """For each slice: the batch part, each word's vocabulary index, and the first word of each row."""
    for batch in batches:
        for part in slices(batch):
            hashes, first = _word_hashes(*utf8(part["text"]))
            yield part, _indexes(hashes, vocabulary), first


def _strides(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each word's stride of ``STEP`` words, counted over all rows, and the first stride of each row."""
    sizes = np.diff(first)
    many = -(-sizes // STEP)
    begin = np.concatenate([[0], np.cumsum(many)])
    place = np.arange(first[-1]) - np.repeat(first[:-1], sizes)
    return np.repeat(begin[:-1], sizes) + place // STEP, begin


def _pieces(items: list[Item]) -> tuple[list[np.ndarray], np.ndarray]:
    """The items' words in even pieces of one to two passages, and the item of each piece."""
    cut = [np.array_split(i.words, max(1, len(i.words) // (2 * STEP))) for i in items]
    return [p for own in cut for p in own], np.repeat(np.arange(len(items)), [len(own) for own in cut])


class RareWords:
    """The rarest words of each item, to find where texts may hold it with other words in between.

    A text that holds ``min_common`` of an item misses the rest of its words at most. So of that
    many words and ``least`` more, whichever they are, it has ``least``; the rarest are seldom met by chance.
    """

    def __init__(self, items: list[Item], counts: np.ndarray, min_common: float):
        self.lengths = np.array([len(i.words) for i in items])
        need = np.ceil(self.lengths * min_common - 1e-9).astype(np.int64)
        self.least = np.minimum(need, np.maximum(3, self.lengths // 4))
        taken = self.lengths - need + self.least
        rare = [np.unique(i.words[np.argsort(counts[i.words], kind="stable")[:n]]) for i, n in zip(items, taken)]
        self.terms = np.concatenate(rare)
        self.item = np.repeat(np.arange(len(items)), [len(r) for r in rare])
        self.posted = np.searchsorted(self.item, np.arange(len(items) + 1))

    def stretches(self, terms: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Rows, items, and the words from and to which a row may hold the item within twice the item's length."""
        used = np.flatnonzero(terms >= 0)
        used = used[np.argsort(terms[used], kind="stable")]
        begin = np.searchsorted(terms[used], self.terms)
        times = np.searchsorted(terms[used], self.terms, side="right") - begin
        before = np.append(0, np.cumsum(times))[self.posted]
        low = 0
        while low < len(self.lengths):
            # A few items at a time, so that memory stays bounded however common their words are.
            high = max(low + 1, int(np.searchsorted(before, before[low] + MOST_HITS, side="right")) - 1)
            own = slice(self.posted[low], self.posted[high])
            many = times[own]
            at = used[np.arange(many.sum()) + np.repeat(begin[own] - np.cumsum(many) + many, many)]
            yield self._close_together(at, np.repeat(self.item[own], many), first)
            low = high

    def _close_together(self, at, item, first):
        order = np.lexsort((at, item))
        at, item = at[order], item[order]
        row = np.searchsorted(first, at, side="right") - 1
        last = np.arange(len(at)) + self.least[item] - 1
        inside = last < len(at)
        last = np.where(inside, last, 0)
        width = 2 * self.lengths[item]
        kept = inside & (item[last] == item) & (row[last] == row) & (at[last] - at < width)
        at, item, row, width = at[kept], item[kept], row[kept], width[kept]
        cell = at // width
        new = np.ones(len(at), bool)
        new[1:] = (item[1:] != item[:-1]) | (row[1:] != row[:-1]) | (cell[1:] != cell[:-1])
        item, row, low = item[new], row[new], (cell * width)[new]
        return row, item, np.maximum(first[row], low - width[new]), np.minimum(first[row + 1], low + 2 * width[new])


def _summed(values: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
    """Sums of rows with equal keys (keys in order)."""
    out = np.zeros((size, values.shape[1]), np.float32)
    if len(keys):
        start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        out[keys[start]] = np.add.reduceat(values, start, axis=0)
    return out


def _collected(table: DataFrame, size: int) -> np.ndarray:
    """Sum float blocks by direction in Spark and bring the fixed-size result to the driver."""

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(size)
        for block in rows["sums"].to_pylist():
            total += np.frombuffer(block, np.float32)
        return pa.table({"direction": rows["direction"].slice(0, 1), "sums": pa.array([total.tobytes()], pa.binary())})

    rows = table.groupBy("direction").applyInArrow(add, _SUMS).collect()
    out = np.zeros((max((r["direction"] for r in rows), default=-1) + 1, size))
    for r in rows:
        out[r["direction"]] = np.frombuffer(r["sums"])
    return out


def _term_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many strides each word of the vocabulary occurs, and the number of all strides."""
    size = len(vocabulary)

    def count(batches):
        total = np.zeros(size + 1, np.int64)
        for _, terms, first in _slices_of_terms(batches, vocabulary):
            stride, begin = _strides(first)
            seen = terms >= 0
            pairs = np.unique(stride[seen] * size + terms[seen])
            total[:size] += np.bincount(pairs % size, minlength=size)
            total[size] += begin[-1]
        yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([total.astype(np.float32).tobytes()], pa.binary())],
                                         ["direction", "sums"])

    counts = _collected(docs.mapInArrow(count, _SUMS), size + 1)
    return counts[0] if len(counts) else np.zeros(size + 1)


def _weights(counts: np.ndarray) -> np.ndarray:
    """Inverse document frequencies for the cosine.

    Terms in over a hundredth of the strides weigh nothing there; items that they make up are found by ``RareWords``.
    """
    return np.where(counts[:-1] > max(20, counts[-1] / 100), 0, np.log((counts[-1] + 1) / (counts[:-1] + 1)))


def latent_directions(docs: DataFrame, vocabulary: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strongest directions of all passages (vocabulary by directions), and how far each is scaled down.

    A randomised decomposition: one pass multiplies the passages' matrix, its
    transpose and a few random vectors; the rest is small algebra.
    """
    size = len(vocabulary)
    test = np.random.default_rng(0).standard_normal((DIRECTIONS + SPARE_DIRECTIONS, size)).astype(np.float32)

    def sketch(batches):
        by_term = np.ascontiguousarray(test.T * weights[:, None], np.float32)
        total = np.zeros((size, len(test)), np.float32)
        for _, terms, first in _slices_of_terms(batches, vocabulary):
            stride, _ = _strides(first)
            used = np.flatnonzero(terms >= 0)
            used = used[weights[terms[used]] > 0]
            for at in range(0, len(used), 200_000):
                hit = used[at:at + 200_000]
                base = stride[hit[0]]
                seen = _summed(by_term[terms[hit]], stride[hit] - base, int(stride[hit[-1]] - base) + 1)
                order = np.argsort(terms[hit], kind="stable")
                total += _summed(seen[stride[hit][order] - base], terms[hit][order], size)
        total *= weights[:, None]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(test), dtype=np.int32)), pa.array([c.tobytes() for c in np.ascontiguousarray(total.T)], pa.binary())],
            ["direction", "sums"])

    image = _collected(docs.mapInArrow(sketch, _SUMS), size).T
    if not image.any():
        return np.zeros((size, 1), np.float32), np.zeros(1, np.float32)
    basis, _ = np.linalg.qr(image)
    inner = basis.T @ image
    strength, turn = np.linalg.eigh(inner @ np.linalg.pinv(test @ image, rcond=1e-9) @ inner.T)
    strength, turn = np.maximum(strength[::-1][:DIRECTIONS], 0), turn[:, ::-1][:, :DIRECTIONS]
    return (basis @ turn).astype(np.float32), (strength / (strength + max(strength[-1], 1e-9))).astype(np.float32)


def common_subsequence(left: np.ndarray, right: np.ndarray) -> int:
    """Length of the longest common subsequence, one big-integer step per element of ``right``."""
    places: dict[int, int] = {}
    for i, w in enumerate(left.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    full = row = (1 << len(left)) - 1
    for w in right.tolist():
        hit = row & places.get(w, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(left) - row.bit_count()


def leaked_passages(docs: DataFrame, benchmark: DataFrame, min_cosine: float = 0.2, min_common: float = 0.7,
                    min_answer: float = 0.6) -> DataFrame:
    """Documents that hold a benchmark item, copied or reworded.

    ``benchmark`` has ``item_id`` and ``text``. Returns one row per document and item
    found: ``doc_id``, ``item_id``, ``word`` (where the closest passage begins),
    ``cosine`` (null if only the item's rarest words led to it), and ``common`` and
    ``answer``, the shares of the item's and of its answer's words that the passage
    has in the same order. Every passage of every whole text is searched, and no item is missed that
    stands within twice its length. Items are taken in blocks of 5000, so what tasks hold
    has a fixed size however large the benchmark is. Null and empty texts hold
    nothing; other columns are ignored.
    """
    own = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text"))
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = _leaked(own, [(r[0], r[1]) for r in rows], min_cosine, min_common, min_answer)
        found = part if found is None else found.unionByName(part)
    return found


def _leaked(docs, rows, min_cosine, min_common, min_answer):
    schema = "doc_id bigint, item_id bigint, word int, cosine double, common double, answer double"
    items, vocabulary = read_items(rows)
    if not items:
        return docs.sparkSession.createDataFrame([], schema)
    counts = _term_counts(docs, vocabulary)
    weights = _weights(counts)
    pieces, whole = _pieces(items)
    vectors = [np.unique(p, return_counts=True) for p in pieces]
    lengths = np.array([len(i.words) for i in items])
    directions, damping = latent_directions(docs, vocabulary, weights)
    latent = (directions * weights[:, None] * np.sqrt(damping)).astype(np.float32)
    known = np.stack([latent[p].sum(axis=0) for p in pieces])
    norms = np.sqrt(np.maximum([((weights[t] * n) ** 2).sum() for t, n in vectors] - (known ** 2).sum(1), 1e-9))
    # For every term, the pieces that have it and the products of weights.
    holder = np.repeat(np.arange(len(pieces)), [len(t) for t, _ in vectors])
    term = np.concatenate([t for t, _ in vectors])
    order = np.argsort(term, kind="stable")
    holder, product = holder[order], (np.concatenate([n for _, n in vectors]) * weights[term] ** 2)[order]
    posted = np.searchsorted(term[order], np.arange(len(vocabulary) + 1))

    rare = RareWords(items, counts, min_common)

    def shares(i, text):
        """Shares of an item's and of its answer's words in the text, or None if one is too small."""
        own = items[i].words
        text = text[np.isin(text, own)]
        if len(text) < min_common * len(own):
            return None
        common = common_subsequence(own, text) / len(own)
        if common < min_common:
            return None
        answer = own[items[i].answer:]
        share = common_subsequence(answer, text) / len(answer)
        return (common, share) if share >= min_answer else None

    def near_pieces(terms, stride, begin):
        """Passages of two strides (named by the first) and pieces of items with a cosine of ``min_cosine`` or more."""
        used = np.flatnonzero(terms >= 0)
        used = used[weights[terms[used]] > 0]
        size = int(begin[-1])
        place, found = stride[used], terms[used]
        joined = np.ones(size + 1, bool)  # whether a stride goes on in the same text
        joined[begin] = False
        seen = _summed(latent[found], place, size + 1)
        seen[:-1] += seen[1:] * joined[1:, None]
        mass = np.bincount(place, weights[found] ** 2, size + 1)
        mass[:-1] += mass[1:] * joined[1:]
        times = posted[found + 1] - posted[found]
        post = np.arange(times.sum()) + np.repeat(posted[found] - np.cumsum(times) + times, times)
        key, value = np.repeat(place, times) * len(pieces) + holder[post], product[post]
        before = joined[np.repeat(place, times)]
        key, value = np.append(key, key[before] - len(pieces)), np.append(value, value[before])
        order = np.argsort(key)
        key, value = key[order], value[order]
        start = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, int)
        shared = np.diff(np.append(start, len(key))) > 1
        total = (np.add.reduceat(value, start) if len(key) else value)[shared]
        at, piece = np.divmod(key[start[shared]], len(pieces))
        dot = total - np.einsum("ij,ij->i", seen[at], known[piece])
        cosine = dot / (norms[piece] * np.sqrt(np.maximum(mass[at] - (seen[at] ** 2).sum(1), 1e-9)))
        kept = cosine >= min_cosine
        return at[kept], piece[kept], cosine[kept]

    def search(batches):
        for part, terms, first in _slices_of_terms(batches, vocabulary):
            stride, begin = _strides(first)
            at, piece, cosine = near_pieces(terms, stride, begin)
            row, item = np.searchsorted(begin, at, side="right") - 1, whole[piece]
            word = (at - begin[row]) * STEP
            # Passages close together, as seen from a long item, are checked at once; the closest names them.
            width = np.maximum(1, lengths[item] // (4 * STEP)) * STEP
            order = np.lexsort((-cosine, word // width, item, row))
            row, item, word, cosine, width = (x[order] for x in (row, item, word, cosine, width))
            new = np.ones(len(row), bool)
            new[1:] = np.any([x[1:] != x[:-1] for x in (row, item, word // width)], axis=0)
            row, item, word, cosine, width = (x[new] for x in (row, item, word, cosine, width))
            begins = first[row] + word // width * width
            low = np.maximum(first[row], begins - lengths[item])
            high = np.minimum(first[row + 1], begins + width + STEP + lengths[item])
            best: dict[tuple[int, int], tuple] = {}
            for r, i, w, c, lo, hi in zip(*(x.tolist() for x in (row, item, word, cosine, low, high))):
                told = shares(i, terms[lo:hi])
                if told and told[0] > best.get((r, i), (0, 0, 0))[2]:
                    best[r, i] = (w, c, *told)
            close = set(best)
            for found in rare.stretches(terms, first):
                for r, i, lo, hi in zip(*(x.tolist() for x in found)):
                    if (r, i) in close or not shares(i, terms[lo:hi]):
                        continue
                    half = -(-int(lengths[i]) // 2)
                    for begins in range(lo, hi, half):
                        told = shares(i, terms[begins:min(hi, begins + 5 * half)])
                        if told and told[0] > best.get((r, i), (0, 0, 0))[2]:
                            best[r, i] = (begins - int(first[r]), None, *told)
            names = part["doc_id"].to_pylist()
            columns = list(zip(*((names[row], items[i].item_id, *v) for (row, i), v in best.items()))) or [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.float64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "item_id", "word", "cosine", "common", "answer"])

    return docs.mapInArrow(search, schema)
