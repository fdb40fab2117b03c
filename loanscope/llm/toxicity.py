"""Toxic passages by maximum-scoring segments over word log-odds.

Terms are lower-cased words and their first few bytes, so that inflected forms
share evidence. Their log-odds between toxic and clean labelled documents use a
Dirichlet prior in proportion to the overall document frequency. Along a text
each telling word scores its log-odds and every other word a small loss; a
linear scan finds all maximal segments. Because scores are log-likelihood
ratios, the best segments of clean texts follow an extreme-value law with unit
decay whose scale is measured on the clean labelled documents; it turns each
segment into a p-value, and a logistic curve turns the joint evidence into a
probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.text import slices, span_hashes, utf8, words

STEMS = (4, 5, 6, 7, 8)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_INNER = np.zeros(256, bool)
_INNER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SPANS = "array<struct<start:int,end:int,score:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Telling terms with their log-odds, and the calibration of segment scores."""

    terms: np.ndarray
    odds: np.ndarray
    loss: float
    scale: float
    slope: float
    intercept: float


def _terms(batch):
    """Hash of every word and of its stems (columns), word spans, and words per row."""
    data, at = utf8(batch["text"])
    starts, ends, first = words(data, at, _INNER)
    lower = _LOWER[data]
    hashes = np.stack([span_hashes(lower, starts, np.minimum(ends, starts + k))
                       for k in (*STEMS, 1 << 40)], axis=1) if len(starts) else np.zeros(
                           (0, len(STEMS) + 1), np.uint64)
    return hashes, starts, ends, first, data, at


def segments(positions: list[int], gains: list[float], loss: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score), in linear time.

    ``positions`` are the telling words in order; every word between them costs
    ``loss``. No segment can be extended or merged with another for a higher
    score.
    """
    found: list[list] = []  # first word, last word, total before, total after, earlier candidate
    total, last = 0.0, -1
    for at, gain in zip(positions, gains):
        total -= loss * (at - last - 1)
        first, before, total, last = at, total, total + gain, at
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                found.append([first, at, before, total, j])
                break
            first, before = found[j][0], found[j][2]
            del found[j:]
    return [(a, b, after - before) for a, b, before, after, _ in found]


def _sampled(docs: DataFrame, labels: DataFrame, max_labelled: int) -> DataFrame:
    """Texts of labelled documents, about ``max_labelled`` of them at most, chosen by id hash."""
    labels = (labels.filter("toxic is not null").groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
              .agg(F.max("toxic").cast("int").alias("toxic")))
    share = min(1.0, max_labelled / max(1, labels.count()))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
                           < F.lit(int(share * 1_000_000)))
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("text", "toxic"))


def _document_counts(batches):
    """Toxic and clean documents of each term, per slice of text."""
    for batch in batches:
        for part in slices(batch):
            hashes, _, _, first, _, _ = _terms(part)
            toxic = part["toxic"].to_numpy(zero_copy_only=False)
            doc = np.repeat(np.arange(len(toxic)), np.diff(first))
            flat, owner = hashes.ravel(), np.repeat(doc, hashes.shape[1])
            order = np.lexsort((owner, flat))
            flat, owner = flat[order], owner[order]
            once = np.ones(len(flat), bool)
            once[1:] = (flat[1:] != flat[:-1]) | (owner[1:] != owner[:-1])
            terms, start = np.unique(flat[once], return_index=True)
            label = toxic[owner[once]]
            bad = np.add.reduceat(label, start, dtype=np.int64) if len(terms) else np.zeros(0, np.int64)
            every = np.diff(np.append(start, len(label)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms.view(np.int64)), pa.array(bad.astype(np.int64)), pa.array((every - bad).astype(np.int64))],
                ["term", "bad", "good"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 200_000,
                 min_documents: int = 4, min_z: float = 4.0, prior: float = 10.0) -> ToxicityModel:
    """Learn telling terms and the score calibration from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0/1, null: unlabelled). About
    ``max_labelled`` rows at most are used, chosen by a hash of the id, which
    bounds the model and the broadcast labels; the rest of the work covers all
    documents. A term needs ``min_documents`` toxic documents and a log-odds
    ``min_z`` standard errors above zero. Without labels of both kinds nothing is
    telling and every document scores the share of toxic labels.
    """
    sample = _sampled(docs, labels, max_labelled)
    n_bad, n_good = (int(n or 0) for n in sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first())
    share = (n_bad + 0.5) / (n_bad + n_good + 1)
    plain = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.01, 1.0, 0.0, math.log(share / (1 - share)))
    if not n_bad or not n_good:
        return plain
    counts = (sample.mapInArrow(_document_counts, "term bigint, bad bigint, good bigint")
              .groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    alpha = prior * (F.col("bad") + F.col("good")) / (n_bad + n_good)
    odds = F.log(F.col("a") / (n_bad + prior)) - F.log(F.col("b") / (n_good + prior))
    rows = (counts.filter(F.col("bad") >= min_documents)
            .select("term", (F.col("bad") + alpha).alias("a"), (F.col("good") + alpha).alias("b"))
            .select("term", odds.alias("odds"), F.sqrt(1 / F.col("a") + 1 / F.col("b")).alias("error"))
            .filter(F.col("odds") >= min_z * F.col("error")).select("term", "odds").toPandas())
    if rows.empty:
        return plain
    terms, odds = rows["term"].to_numpy(np.int64).view(np.uint64), rows["odds"].to_numpy(float)
    order = np.argsort(terms)
    model = ToxicityModel(terms[order], odds[order], 0.01, 1.0, 0.0, 0.0)
    return _calibrated(sample, model)


def _calibrated(sample: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit the extreme-value scale on clean documents and the logistic curve on all."""

    def best(batches):
        for batch in batches:
            for part in slices(batch):
                found = [max((s[2] for s in doc), default=0.0) for doc, _ in _passages(part, model)]
                size = np.diff(_terms(part)[3])
                yield pa.RecordBatch.from_arrays(
                    [part["toxic"], pa.array(np.round(found, 1)), pa.array(np.maximum(1, size).astype(np.int64))],
                    ["toxic", "score", "words"])

    table = (sample.mapInArrow(best, "toxic int, score double, words bigint")
             .groupBy("toxic", "score", F.floor(F.log2("words")).alias("size"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("words").alias("words")).toPandas())
    clean = table[table["toxic"] == 0]
    hit = clean[clean["score"] > 0]
    scale = (hit["n"].sum() + 0.5) / (clean["words"].sum() * math.exp(-max(0.5, hit["score"].min() if len(hit) else 0.5)))
    model = ToxicityModel(model.terms, model.odds, model.loss, float(scale), 0.0, 0.0)
    x = np.array([evidence([s], w / n, model) for s, w, n in zip(table["score"], table["words"], table["n"])])
    y, n = table["toxic"].to_numpy(float), table["n"].to_numpy(float)
    slope, intercept = _logistic(x, y, n)
    return ToxicityModel(model.terms, model.odds, model.loss, float(scale), slope, intercept)


def evidence(scores: list[float], n_words: float, model: ToxicityModel) -> float:
    """Joint surprise of a text's segments: the sum of -ln p over those with p below 0.05."""
    total = 0.0
    for s in scores:
        if s > 0:
            expected = model.scale * n_words * math.exp(-s)
            p = -math.expm1(-expected)
            total += -math.log(max(p, 1e-300)) if p < 0.05 else 0.0
    return min(total, 50.0)


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression of one variable, with a weak pull towards zero."""
    a = np.stack([x, np.ones_like(x)], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        grad = a.T @ (n * (y - p)) - 0.1 * w
        step = np.linalg.solve((a * (n * p * (1 - p))[:, None]).T @ a + 0.1 * np.eye(2), grad)
        w = w + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return max(0.0, float(w[0])), float(w[1])


def _passages(part, model: ToxicityModel):
    """For each row of a slice: its maximal segments as byte spans with scores, and its word count."""
    hashes, starts, ends, first, _, at = _terms(part)
    gain = np.zeros(len(hashes))
    if len(model.terms):
        for column in hashes.T:
            i = np.minimum(np.searchsorted(model.terms, column), len(model.terms) - 1)
            gain = np.maximum(gain, np.where(model.terms[i] == column, model.odds[i], 0.0))
    hits = np.flatnonzero(gain)
    bounds = np.searchsorted(hits, first)
    for row in range(len(first) - 1):
        own = hits[bounds[row]:bounds[row + 1]]
        found = segments((own - first[row]).tolist(), gain[own].tolist(), model.loss) if len(own) else []
        lo = first[row]
        yield ([(int(starts[lo + a] - at[row]), int(ends[lo + b] - at[row]), s) for a, b, s in found],
               int(first[row + 1] - lo))


def toxic_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` (0 to 1) and the toxic ``passages``.

    Passages are maximal segments with p below 0.05, as code-point spans. Null
    and empty texts have none and get the lowest score. Other columns are ignored.
    """

    def scored(batches):
        for batch in batches:
            for part in slices(batch):
                scores, spans = [], []
                for row, (found, size) in enumerate(_passages(part, model)):
                    x = evidence([s for _, _, s in found], size, model)
                    scores.append(1 / (1 + math.exp(-model.slope * x - model.intercept)))
                    told = [f for f in found if evidence([f[2]], size, model) > 0]
                    raw = (part["text"][row].as_py() or "").encode() if told else b""
                    spans.append([{"start": len(raw[:a].decode()), "end": len(raw[:b].decode()), "score": s}
                                  for a, b, s in told])
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(scores, pa.float64()), pa.array(spans, kind)],
                    ["doc_id", "score", "passages"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(scored, f"doc_id bigint, score double, passages {_SPANS}"))
