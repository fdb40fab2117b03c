"""Personal data in texts: fixed patterns, and terms that give a protected value away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern. The words of all texts with a mention are then counted: a term
discloses a value if seeing the term leaves at most one bit of doubt whether the
value is there too (half of the term's documents hold it), and tells at least one
bit more than not seeing it. Both are measured in bits a document, so the rule
does not change with the size of the corpus. The most telling terms are removed,
others generalised, wherever they occur: a name that gives an address away does
so in other texts too.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.storage import saved
from loanscope.llm.text import mixed, slices

KINDS = ("email", "ip", "card", "phone", "term")
SKETCH_BITS = 1 << 22
SHINGLE, MARKS = 5, 16

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"\w+")
_SPAN = "struct<kind:string,start:int,end:int>"
_KEY = "struct<doc_id:bigint,text:bigint>"


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Matches of the fixed patterns as (start, index of the kind, end), in order.

    Matches of a kind are leftmost and do not overlap; one that fails its check
    (parts up to 255; 14 to 19 digits passing Luhn; 10 to 15 digits) is dropped.
    """
    found, free = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, 0, m.end()))
            free = m.end()
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _hash(text: str) -> int:
    return int(np.uint64(xxhash.xxh64_intdigest(text.lower().encode())).view(np.int64))


class _TermHashes(dict):
    """Hashes of words, kept for the most recent ones."""

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = found = _hash(word)
        return found


def _other_terms(text: str, spans: list[tuple[int, int, int]], hashes: _TermHashes) -> list[int]:
    """The different terms of a text outside its mentions."""
    rest, at = [], 0
    for start, _, end in spans:
        rest.append(text[at:start])
        at = max(at, end)
    return list({hashes[w] for w in set(_WORD.findall(" ".join([*rest, text[at:]])))})


def _marks(text: str, hashes: _TermHashes) -> list[int]:
    """The smallest hash of the text's five-word shingles under each of several seeds.

    Two texts agree in as many of them as their shingles overlap.
    """
    words = np.array([hashes[w] for w in _WORD.findall(text)] or [0]).astype(np.uint64)
    wide = min(SHINGLE, len(words))
    rows = np.lib.stride_tricks.sliding_window_view(words, wide)
    shingles = mixed((rows * mixed(np.arange(1, wide + 1, dtype=np.uint64))).sum(1, dtype=np.uint64))
    return [int(mixed(shingles ^ seed).min().view(np.int64)) for seed in mixed(np.arange(1, MARKS + 1, dtype=np.uint64))]


def _key(docs: DataFrame):
    """A row's id and a hash of its text, so that texts sharing an id, or without one, stay apart."""
    return F.struct(docs["doc_id"].cast("bigint").alias("doc_id"), F.xxhash64(docs["text"].cast("string")).alias("text"))


def _mentions(docs: DataFrame) -> DataFrame:
    """Spans of every text and, where it has any, their different values, the text's other terms and its marks."""
    span = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    numbers = pa.list_(pa.int64())

    def scan(batches):
        hashes = _TermHashes()
        for batch in batches:
            for part in slices(batch):
                spans, values, terms, marks = [], [], [], []
                for text in part["text"].to_pylist():
                    found = pattern_spans(text or "")
                    spans.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found])
                    values.append(list({_hash(text[a:b]) for a, _, b in found}))
                    terms.append(_other_terms(text, found, hashes) if found else [])
                    marks.append(_marks(text, hashes) if found else [])
                yield pa.RecordBatch.from_arrays(
                    [part["key"], pa.array(spans, pa.list_(pa.struct(span))), *(pa.array(c, numbers) for c in (values, terms, marks))],
                    ["key", "spans", "values", "terms", "marks"])

    return docs.mapInArrow(scan, f"key {_KEY}, spans array<{_SPAN}>, values array<bigint>, terms array<bigint>, marks array<bigint>")


def _weighed(found: DataFrame) -> DataFrame:
    """Each text with mentions once: its rows (``copies``) and its ``weight``, one over the number of its near copies.

    Texts are near copies if at least half of their marks agree.
    """
    texts = saved(found.filter(F.size("values") > 0).groupBy(F.col("key.text").alias("text"))
                  .agg(F.first("marks").alias("marks"), F.count(F.lit(1)).alias("copies")), "texts")
    marks = texts.select("text", F.posexplode("marks").alias("at", "mark"))
    alike = marks.groupBy("at", "mark").count()
    near = marks.join(alike, ["at", "mark"]).groupBy("text").agg(
        (1 / F.sort_array(F.collect_list("count"), asc=False)[MARKS // 2 - 1]).alias("weight"))
    return texts.select("text", "copies").join(near, "text")


def _bit_map(terms: DataFrame) -> np.ndarray:
    """A packed bit map of the terms, whose size is fixed; other terms may share their bits."""
    bits = terms.select(F.pmod("term", F.lit(SKETCH_BITS)).alias("bit")).distinct().toPandas()["bit"].to_numpy(np.int64)
    wanted = np.zeros(SKETCH_BITS, bool)
    wanted[bits] = True
    return np.packbits(wanted)


def _document_frequencies(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """In how many documents each of ``terms`` occurs, over the whole corpus."""
    packed = _bit_map(terms)

    def count(batches):
        mask, hashes = np.unpackbits(packed).astype(bool), _TermHashes()
        for batch in batches:
            total: dict[int, int] = {}
            for text in batch["text"].to_pylist():
                for term in {hashes[w] for w in set(_WORD.findall(text or ""))}:
                    if mask[term % SKETCH_BITS]:
                        total[term] = total.get(term, 0) + 1
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.int64())],
                                             ["term", "n"])

    return docs.mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n_term"))


def _occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Every place in every text that has one of ``terms``, and a few others that share their bits."""
    packed = _bit_map(terms)

    def scan(batches):
        mask, hashes = np.unpackbits(packed).astype(bool), _TermHashes()
        for batch in batches:
            for part in slices(batch):
                rows, found = [], []
                for row, text in enumerate(part["text"].to_pylist()):
                    wanted = {w: t for w in set(_WORD.findall(text or "")) if mask[(t := hashes[w]) % SKETCH_BITS]}
                    own = [(wanted[m[0]], m.start(), m.end()) for m in _WORD.finditer(text) if m[0] in wanted] if wanted else []
                    rows += [row] * len(own)
                    found += own
                term, start, end = zip(*found) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays(
                    [part["key"].take(pa.array(rows, pa.int64())), pa.array(term, pa.int64()), pa.array(start, pa.int32()),
                     pa.array(end, pa.int32())], ["key", "term", "start", "end"])

    return docs.mapInArrow(scan, f"key {_KEY}, term bigint, start int, end int")


def disclosing_terms(found: DataFrame, docs: DataFrame, min_settings: float, threshold: float) -> DataFrame:
    """Hashes of the terms that give some value away, and the share of a term's documents with that value."""
    texts = saved(_weighed(found), "weights")
    held = found.select(F.col("key.text").alias("text"), "terms", F.explode("values").alias("value")).dropDuplicates(["text", "value"])
    # Terms are paired only with values in enough settings; no other value can reach min_settings.
    values = saved(held.select("text", "value").join(texts, "text").groupBy("value")
                   .agg(F.sum("copies").alias("n_value"), F.sum("weight").alias("settings"))
                   .filter(F.col("settings") >= min_settings - 1e-6).select("value", "n_value"), "values")
    pairs = saved(held.join(values, "value").join(texts, "text").select("value", "copies", "weight", F.explode("terms").alias("term"))
                  .groupBy("value", "term").agg(F.sum("copies").alias("n_both"), F.sum("weight").alias("settings"))
                  .filter(F.col("settings") >= min_settings - 1e-6), "pairs")
    share = F.col("settings") / (F.col("settings") + F.col("n_term") - F.col("n_both"))
    return (pairs.join(_document_frequencies(docs, pairs), "term").join(values, "value").withColumn("disclosure", share)
            .filter((F.col("disclosure") >= threshold) & (F.col("disclosure") >= 2 * F.col("n_value") / found.count()))
            .groupBy("term").agg(F.max("disclosure").alias("disclosure")))


def private_spans(docs: DataFrame, min_settings: int = 3, threshold: float = 0.5) -> DataFrame:
    """Spans of personal data and of disclosing terms in every whole text.

    Returns ``doc_id`` and ``spans``, an array of (``kind``, ``start``, ``end``,
    ``disclosure``) in order of start, then kind; offsets are code points, end exclusive.
    A ``term`` occurs together with some value in at least ``min_settings`` different
    texts, anywhere in them, and at least the share ``threshold`` of the term's documents hold
    that value, twice as often as others; it is marked in all texts, also in those without
    the value. Copies and near copies of a text with the value count once. Null and empty texts
    have no spans. Every row is judged by its own text, also where rows share an id or have none.
    """
    return _keyed_spans(docs, min_settings, threshold).select("key.doc_id", "spans")


def _keyed_spans(docs: DataFrame, min_settings: int, threshold: float) -> DataFrame:
    own = docs.select(_key(docs).alias("key"), docs["text"].cast("string").alias("text"))
    found = saved(_mentions(own), "mentions")
    telling = saved(disclosing_terms(found, own, min_settings, threshold), "telling")
    base = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.lit(list(KINDS)), s["kind"]).alias("at"), s["end"].alias("end"),
        s["kind"].alias("kind"), F.lit(1.0).alias("disclosure")))
    terms = (_occurrences(own, telling).join(telling, "term").groupBy("key", "start", "end")
             .agg(F.max("disclosure").alias("disclosure")).groupBy("key").agg(F.collect_list(F.struct(
                 "start", F.lit(len(KINDS)).cast("bigint").alias("at"), "end", F.lit("term").alias("kind"), "disclosure")).alias("told")))
    outside = F.filter("told", lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    spans = found.select("key", "spans").join(terms, "key", "left").select("key", F.when(
        F.col("told").isNull(), base).otherwise(F.concat(base, outside)).alias("all"))
    return spans.select("key", F.transform(F.array_sort("all"), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["disclosure"].alias("disclosure"))).alias("spans"))


def sanitised(text: str | None, spans, remove_above: float = 0.8) -> str | None:
    """The text with each span replaced by its kind in brackets; the most telling terms are removed.

    Overlapping spans merge and take the name of the first.
    """
    if spans is None or not len(spans):
        return text
    out, at = [], 0
    for s in spans:
        if s["start"] >= at:
            gone = s["kind"] == "term" and s["disclosure"] >= remove_above
            out += [text[at:s["start"]], "" if gone else f"[{s['kind']}]"]
        at = max(at, s["end"])
    return "".join(out) + text[at:]


def sanitise_documents(docs: DataFrame, min_settings: int = 3, threshold: float = 0.5) -> DataFrame:
    """``docs`` with personal data and disclosing terms replaced in ``text``; rows and other columns stay."""
    spans = saved(_keyed_spans(docs, min_settings, threshold).filter(F.size("spans") > 0).dropDuplicates(["key"])
                  .select(F.col("key").alias("__key"), F.col("spans").alias("__spans")), "spans")

    @F.pandas_udf("string")
    def clean(texts, found):
        return texts.combine(found, sanitised)

    # Only texts with spans go to the function; the others reach it as nulls.
    touched = F.col("__spans").isNotNull()
    text = F.when(touched, clean(F.when(touched, F.col("text")), "__spans")).otherwise(F.col("text"))
    return docs.join(spans, _key(docs) == spans["__key"], "left").withColumn("text", text).select(docs.columns)
