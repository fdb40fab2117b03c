"""Packed token-id matrices: whole documents laid into rows of equal length.

Each task packs the documents it reads, largest first, into the fullest row
with room. Rows are found in a segment tree over free room. Token ids never move
between executors; half-filled rows stay open from one buffer of documents to
the next, so only a task's last rows hold padding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from loanscope.llm.text import slices
from loanscope.llm.tokens import encoder

MATRIX_ROWS = 256
SCHEMA = ("matrix_id bigint, n_rows int, width int, ids binary, positions binary, segment_ends array<int>, "
          "doc_ids array<bigint>, doc_starts array<bigint>")


class RoomTree:
    """Open rows by free room, with best-fit search in logarithmic time.

    A segment tree counts open rows for ranges of room; the smallest room that
    is large enough is found by one walk up and one down.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, row) -> None:
        if room:
            self.rows[room].append(row)
            self._add(room, 1)

    def take(self, size: int):
        """Remove and return (room, row) for the smallest room of at least ``size``, or None."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.rows[room].pop()

    def take_fullest(self):
        return self.take(1)


def packed_matrices(docs: DataFrame, tokenizer: str, width: int = 2048, end_id: int = 50256) -> DataFrame:
    """Lay every document's token ids, closed by ``end_id``, into matrices of ``width`` columns.

    Documents longer than a row are split without loss: full rows first, the
    rest packed like a short document. One row per matrix of up to 256 rows:

    * ``ids``: row-major little-endian unsigned 32-bit ids; padding is ``end_id``;
    * ``positions``: same layout, the position of each id within its segment,
      restarting at 0 with every segment (padding counts as a segment);
    * ``segment_ends``: cumulative segment lengths over the flattened matrix;
    * ``doc_ids``, ``doc_starts``: document of each segment and the segment's
      place among its ids (null for padding).

    A null or empty text is the end id alone; an empty table gives no matrix.
    """

    def pack(batches):
        task = TaskContext.get().partitionId()
        tree, full, made = RoomTree(width), [], 0
        for batch in batches:
            for part in slices(batch):
                ids, at = encoder(tokenizer).encode(part["text"])
                pieces = []
                for i, doc in enumerate(part["doc_id"].to_pylist()):
                    own = np.append(ids[at[i]:at[i + 1]], end_id).astype("<u4")
                    pieces += [(len(own[a:a + width]), doc, a, own[a:a + width]) for a in range(0, len(own), width)]
                pieces.sort(key=lambda p: -p[0])
                for size, *piece in pieces:
                    room, row = tree.take(size) or (width, [])
                    row.append(piece)
                    if room == size:
                        full.append(row)
                    else:
                        tree.put(room - size, row)
                while len(full) >= MATRIX_ROWS or tree.count[1] > 4 * MATRIX_ROWS:
                    while len(full) < MATRIX_ROWS:
                        full.append(tree.take_fullest()[1])
                    yield matrix(full[:MATRIX_ROWS], (task << 32) + made)
                    full, made = full[MATRIX_ROWS:], made + 1
        while tree.count[1]:
            full.append(tree.take_fullest()[1])
        for i in range(0, len(full), MATRIX_ROWS):
            yield matrix(full[i:i + MATRIX_ROWS], (task << 32) + made)
            made += 1

    def matrix(rows, number):
        ids = np.full((len(rows), width), end_id, "<u4")
        sizes, names, starts = [], [], []
        for line, row in zip(ids, rows):
            end = 0
            for doc, start, own in row:
                line[end:end + len(own)] = own
                end += len(own)
                sizes.append(len(own)), names.append(doc), starts.append(start)
            if end < width:
                sizes.append(width - end), names.append(None), starts.append(None)
        ends = np.cumsum(sizes)
        positions = np.arange(ids.size) - np.repeat(ends - sizes, sizes)
        values = [number, len(rows), width, ids.tobytes(), positions.astype("<u4").tobytes(), ends.tolist(),
                  names, starts]
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()),
                 pa.list_(pa.int64()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                          [c.split()[0] for c in SCHEMA.split(", ")])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(pack, SCHEMA)
