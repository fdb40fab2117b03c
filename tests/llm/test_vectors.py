"""Vector codes and clusters against plain versions of the same rounds, over rows the tests build."""

import hashlib

import numpy as np
import pytest

from loanscope.llm.clusters import centroid_clusters, nearest_centroids
from loanscope.llm.codebooks import product_codes
from loanscope.llm.covertree import assign, build_tree
from loanscope.llm.storage import bound_batches
from loanscope.llm.vectors import squared_distances

SCHEMA = "vec_id bigint, embedding array<float>, label int, vector string, ids int"


def _plain_rounds(points, entries, rounds):
    """Lloyd's rounds with every distance computed, in Python's own integers."""
    entries = [list(map(int, e)) for e in entries]

    def nearest(p):
        away = [sum((int(a) - b) ** 2 for a, b in zip(p, e)) for e in entries]
        return away.index(min(away)), min(away)

    for _ in range(rounds):
        labels = [nearest(p)[0] for p in points]
        for i in range(len(entries)):
            own = [p for p, at in zip(points, labels) if at == i]
            if own:
                entries[i] = [sum(int(x) for x in column) // len(own) for column in zip(*own)]
    return entries, [nearest(p) for p in points]


@pytest.fixture(scope="module")
def vectors():
    """Clustered vectors, many equal ones, and vectors that must be left out; extra columns have names used inside."""
    rng = np.random.default_rng(3)
    good = np.concatenate([rng.normal(c, 0.2, (60, 8)) for c in (-1, 0, 2)]).astype(np.float32)
    good[100:150] = good[100]
    rows = [(i * 3 % 541, [float(x) for x in v], None if i % 7 == 0 else i % 4, "x", 1) for i, v in enumerate(good)]
    rows += [rows[5], rows[5]]
    odd = [None, [], [1.0] * 7, [1.0] * 7 + [None], [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    return rows, [(600 + i, v, 1, "x", 1) for i, v in enumerate(odd)]


def test_codes_equal_plain_rounds(spark, vectors):
    rows, odd = vectors
    found, books = product_codes(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), parts=2, entries=12, rounds=3)
    kept = sorted(rows)
    whole = np.floor(np.array([r[1] for r in kept]) * 1024).astype(int)
    expected = [_plain_rounds(part, part[:12], 3) for part in np.split(whole, 2, axis=1)]
    assert [b.tolist() for b in books] == [e for e, _ in expected]
    plain = sorted((r[0], r[2] if r[2] is not None else -1, [at for at, _ in pair], sum(d for _, d in pair))
                   for r, *pair in zip(kept, *(n for _, n in expected)))
    assert plain == sorted((r.vec_id, r.label if r.label is not None else -1, r.codes, r.error) for r in found.collect())


def test_clusters_equal_plain_rounds(spark, vectors):
    rows, odd = vectors
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    found, centroids = centroid_clusters(df, centroids=6, rounds=3, width=8, leading=3)
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    whole = np.floor(np.array([r[1] for r in order]) * 256).astype(int)
    entries, nearest = _plain_rounds(whole, whole[:6], 3)
    assert centroids.tolist() == entries
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found.collect()) == sorted(
        (r[0], *n) for r, n in zip(order, nearest))


def test_empty_tables_and_unusable_vectors_give_no_rows(spark, vectors):
    for rows in ([], vectors[1]):
        df = spark.createDataFrame(rows, SCHEMA).filter("embedding is null or size(embedding) <> 7")
        codes, books = product_codes(df)
        clusters, centroids = centroid_clusters(df)
        assert codes.count() == clusters.count() == books.size == len(centroids) == 0


def test_vectors_without_ids_or_labels(spark):
    df = spark.createDataFrame([(None, [1.0, 2.0]), (4, [1.0, 2.0]), (None, [9.0, -9.0])], "vec_id bigint, embedding array<double>")
    codes, books = product_codes(df, parts=2, entries=2)
    # Both entries start as equal vectors; the first takes all members and moves, the second stays.
    assert {(r.vec_id, r.label, tuple(r.codes), r.error) for r in codes.collect()} == {
        (None, None, (1, 1), 0), (4, None, (1, 1), 0), (None, None, (0, 0), 0)}
    assert books.tolist() == [[[9216], [1024]], [[-9216], [2048]]]
    assert sorted(r.distance for r in centroid_clusters(df, 3, width=2)[0].collect()) == [0, 0, 0]


@pytest.mark.parametrize("spread", [0.0, 3.0, 300.0])
def test_tree_assigns_as_plain_comparison(spread):
    rng = np.random.default_rng(1)
    points = np.floor(rng.normal(0, spread, (700, 4)) + rng.integers(0, 3, 700)[:, None] * 1000).astype(np.int64)
    entries = np.concatenate([points[:20], points[:3]])
    labels, sums = assign(build_tree(points), points, entries)
    assert (labels == squared_distances(points, entries).argmin(1)).all()
    for i in range(len(entries)):
        assert sums[i].tolist() == [*points[labels == i].sum(0), (labels == i).sum()]


def test_largest_components_stay_exact():
    far = np.array([[2**27, -2**27] * 32, [2**27 - 1, -2**27] * 32, [0] * 64])
    assert squared_distances(far, far)[0].tolist() == [0, 32, 64 * 2**54]
    labels, away = nearest_centroids(far, np.zeros((3, 2)), far, np.zeros((3, 2)))
    assert labels.tolist() == [0, 1, 2] and away.tolist() == [0, 0, 0]


def test_batches_are_bounded_unless_set(spark):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(setting)
    bound_batches(spark)
    assert spark.conf.get(setting) == "4000000"
    spark.conf.set(setting, "9000000")
    bound_batches(spark)
    assert spark.conf.get(setting) == "9000000"
    spark.conf.unset(setting)
