"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections apart changes the tokens at their edges. Here the document's
fields are joined by line feeds and encoded once; every token keeps its span in
the text, and token spans are joined with section spans. A token that crosses
an edge is allocated by an explicit rule.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.text import slices, utf8
from loanscope.llm.tokens import encoder

RULES = ("start", "end", "share")


def tokens_before(places: np.ndarray, spans: np.ndarray, rule: str) -> np.ndarray:
    """How many tokens lie before each place of a text, given the tokens' edges (one more than tokens).

    ``start``: tokens whose first byte lies before it; ``end``: tokens that end
    at or before it; ``share``: as ``end``, plus the part of a crossing token's
    bytes that lies before it.
    """
    if rule == "start":
        return np.searchsorted(spans[:-1], places, side="left").astype(float)
    if rule == "end":
        return np.searchsorted(spans[1:], places, side="right").astype(float)
    return np.interp(places, spans, np.arange(len(spans)))


def section_tokens(docs: DataFrame, tokenizer: str, fields: tuple[str, ...] = ("text",),
                   rule: str = "start") -> DataFrame:
    """Tokens of every section (line) of every field of each document.

    Each section includes the line feed that closes it, so a document's counts
    add up to its tokens under any ``rule``: ``start`` gives a crossing token to
    the section holding its first byte, ``end`` to the one holding its last,
    ``share`` splits it by bytes. Returns ``doc_id``, ``field``, ``section`` (from 0
    within its field), ``start`` and ``end`` (code points within the field, end
    exclusive) and ``n_tokens`` (double). Null fields count as empty and have one
    section without text of their own.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    names = [f"f{i}" for i in range(len(fields))]
    own = [F.coalesce(F.col(f).cast("string"), F.lit("")) for f in fields]
    whole = own[0] if len(own) == 1 else F.concat_ws("\n", *own)
    # A field's line feeds tell how many of the document's sections are its own.
    lines = [(F.length(c) - F.length(F.replace(c, F.lit("\n"), F.lit(""))) + 1).alias(n) for c, n in zip(own, names)]

    def count(batches):
        for batch in batches:
            for part in slices(batch):
                model = encoder(tokenizer)
                ids, first = model.encode(part["text"])
                data, at = utf8(part["text"])
                spans = np.concatenate([[0], np.cumsum(model.token_bytes[ids])])
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                feeds = np.flatnonzero(data == 10) + 1
                of = np.searchsorted(feeds, at[1:], side="right")
                rows = len(at) - 1
                # A text that ends in a line feed has an empty last section.
                edges = [np.concatenate([[at[i]], feeds[(of[i - 1] if i else 0):of[i]], [at[i + 1]]])
                         for i in range(rows)]
                sizes = np.array([len(e) - 1 for e in edges])
                per_field = np.stack([part[n].to_numpy(zero_copy_only=False) for n in names], axis=1)
                before = np.concatenate([tokens_before(e, spans[first[i]:first[i + 1] + 1], rule)
                                         for i, e in enumerate(edges)])
                before[np.cumsum(sizes + 1) - 1] = np.diff(first)
                before[np.cumsum(sizes + 1) - sizes - 1] = 0
                gaps = np.delete(np.diff(before), np.cumsum(sizes + 1)[:-1] - 1)
                flat = per_field.ravel()
                field = np.repeat(np.tile(np.arange(len(names)), rows), flat)
                section = np.arange(len(field)) - np.repeat(np.cumsum(flat) - flat, flat)
                lo = np.concatenate([chars[e[:-1]] for e in edges])
                hi = np.concatenate([chars[e[1:]] for e in edges])
                origin = np.repeat(lo[np.cumsum(flat) - flat], flat)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(np.repeat(np.arange(rows), sizes))),
                     pa.array(np.array(fields, object)[field], pa.string()), pa.array(section.astype(np.int32)),
                     pa.array((lo - origin).astype(np.int64)), pa.array((hi - origin).astype(np.int64)),
                     pa.array(gaps)], ["doc_id", "field", "section", "start", "end", "n_tokens"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), whole.alias("text"), *lines).mapInArrow(
        count, "doc_id bigint, field string, section int, start bigint, end bigint, n_tokens double")
