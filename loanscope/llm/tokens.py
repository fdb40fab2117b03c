"""Byte-level BPE token ids for whole columns of text.

The usual byte-level split pattern cuts a text into pieces (a word with its
leading blank, digits, punctuation, white space). Pieces of a batch are found
with array operations, every distinct piece is encoded once, and the ids are
spread back over the texts. Texts with characters outside the tabulated range
take the library's own encoder. Special-token strings in a text are ordinary
text. Ids equal those of the tokenizer file's own library.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import tiktoken

from loanscope.llm.text import span_hashes, utf8

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 1_500_000
_TABLED = 0x0530
_WHITE, _LETTER, _NUMBER, _OTHER, _FOREIGN = range(5)


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    table = np.full(0x110000, _FOREIGN, np.uint8)
    for cp in [*range(_TABLED), *range(0x2010, 0x2028), *range(0x2030, 0x205F), 0x20AC]:
        kind = unicodedata.category(chr(cp))
        table[cp] = {"L": _LETTER, "N": _NUMBER}.get(kind[0], _OTHER if kind != "Cn" else _FOREIGN)
    table[[9, 10, 11, 12, 13, 32, 0x85, 0xA0]] = _WHITE
    return table


def _byte_of() -> dict[str, int]:
    """The printable stand-ins that byte-level vocabularies use for the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TextEncoder:
    """Encodes columns of text with one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"] for t in spec.get("added_tokens", [])}
        byte_of = _byte_of()
        ranks = {bytes(byte_of[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self._own = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks,
                                      special_tokens={})
        self._line_feed = ranks[b"\n"]
        self._forget()
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.token_bytes[i] = len(token)

    def encode(self, column) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end (int32), and each text's offset among them."""
        data, at = utf8(column)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(at), np.int64)
        lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        edges = lead[at]
        chars = np.frombuffer(bytes(data).decode("utf-8").encode("utf-32-le"), np.uint32)
        kinds = _classes()[chars]
        if (kinds == _FOREIGN).any():
            return self._mixed(column, chars, kinds, edges)
        return self._fast(chars, kinds, edges)

    def _mixed(self, column, chars, kinds, edges):
        foreign = np.add.reduceat(np.append(kinds == _FOREIGN, False), edges[:-1], dtype=np.int64)
        foreign[edges[1:] == edges[:-1]] = 0
        texts = column.to_pylist()
        parts = []
        run = np.flatnonzero(np.diff(np.concatenate([[-1], (foreign > 0).astype(int), [-1]])))
        for a, b in zip(run[:-1], run[1:]):
            if foreign[a]:
                parts += [np.array(self._own.encode_ordinary(t or ""), np.int32) for t in texts[a:b]]
            else:
                lo, hi = edges[a], edges[b]
                ids, at = self._fast(chars[lo:hi], kinds[lo:hi], edges[a:b + 1] - lo)
                parts += np.split(ids, at[1:-1])
        return (np.concatenate(parts).astype(np.int32),
                np.concatenate([[0], np.cumsum([len(p) for p in parts])]))

    def _fast(self, chars, kinds, edges):
        if not len(chars):
            return np.zeros(0, np.int32), np.zeros(len(edges), np.int64)
        starts = np.flatnonzero(_piece_starts(chars, kinds, edges))
        ends = np.append(starts[1:], len(chars))
        keys, where, back = np.unique(span_hashes(chars, starts, ends), return_index=True,
                                      return_inverse=True)
        first, sizes = self._looked_up(keys, chars, starts[where], ends[where])
        counts = sizes[back]
        offsets = np.concatenate([[0], np.cumsum(counts)])
        take = np.arange(offsets[-1]) + np.repeat(first[back] - offsets[:-1], counts)
        return self._flat[take], offsets[np.searchsorted(starts, edges)]

    def _looked_up(self, keys, chars, starts, ends):
        """Where the ids of each distinct piece begin in the store, and how many there are."""
        if len(self._keys) > CACHED_PIECES:
            self._forget()
        at = np.searchsorted(self._keys, keys)
        new = np.append(self._keys, np.uint64(0))[at] != keys
        if new.any():
            flat, first, sizes = self._encoded(chars, starts[new], ends[new])
            self._first = np.insert(self._first, at[new], first + len(self._flat))
            self._sizes = np.insert(self._sizes, at[new], sizes)
            self._keys = np.insert(self._keys, at[new], keys[new])
            self._flat = np.concatenate([self._flat, flat])
            at = np.searchsorted(self._keys, keys)
        return self._first[at], self._sizes[at]

    def _encoded(self, chars, starts, ends):
        """Encode distinct pieces in one call, a line feed after each.

        A line feed between other text is always a piece and a token of its
        own; pieces that hold one themselves are encoded apart.
        """
        lengths = ends - starts + 1
        after = np.cumsum(lengths)
        spelled = chars[np.minimum(np.arange(after[-1]) + np.repeat(starts - after + lengths, lengths),
                                   len(chars) - 1)]
        spelled[after - 1] = 10
        white = _classes()[chars[ends - 1]] == _WHITE
        kept = np.repeat(~white, lengths)
        ids = np.array(self._own.encode_ordinary(spelled[kept].tobytes().decode("utf-32-le")), np.int32)
        stops = np.flatnonzero(ids == self._line_feed)
        first, sizes = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        first[~white] = np.concatenate([[0], stops[:-1] + 1])[:len(stops)]
        sizes[~white] = stops - first[~white]
        apart, total = [ids], len(ids)
        for i in np.flatnonzero(white):
            own = self._own.encode_ordinary(chars[starts[i]:ends[i]].tobytes().decode("utf-32-le"))
            first[i], sizes[i], total = total, len(own), total + len(own)
            apart.append(np.array(own, np.int32))
        return np.concatenate(apart), first, sizes

    def _forget(self):
        self._keys, self._flat = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self._first = self._sizes = np.zeros(0, np.int64)


def _piece_starts(chars: np.ndarray, kinds: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Marks the first character of every piece that the split pattern finds."""
    n = len(chars)
    edge = np.zeros(n + 1, bool)
    edge[edges] = True
    starts = edge[:-1].copy()
    starts[1:] |= kinds[1:] != kinds[:-1]
    # White space before other text gives up its last character, and a blank joins what follows.
    after = 1 + np.flatnonzero((kinds[1:] != _WHITE) & (kinds[:-1] == _WHITE) & ~edge[1:-1])
    starts[after - 1] = True
    starts[after] = chars[after - 1] != 32
    # Contractions: an apostrophe that opens a piece, then s, t, m, d, re, ve or ll.
    quote = np.flatnonzero((chars == 39) & starts)
    quote = quote[(quote + 1 < n) & ~edge[np.minimum(quote + 1, n)]]
    one = np.isin(chars[quote + 1], [ord(c) for c in "stmd"])
    third = np.where((quote + 2 < n) & ~edge[np.minimum(quote + 2, n)],
                     chars[np.minimum(quote + 2, n - 1)], 0)
    pair = chars[quote + 1].astype(np.int64) * 65536 + third
    two = np.isin(pair, [ord(a) * 65536 + ord(b) for a, b in ("re", "ve", "ll")])
    for chosen, length in ((quote[one], 2), (quote[two], 3)):
        starts[chosen + 1] = False
        rest = chosen + length
        rest = rest[rest < n]
        starts[rest[kinds[rest] == _LETTER]] = True
    return starts


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return TextEncoder(path)
