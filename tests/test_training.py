"""Metrics, splits, neighbour search and oversampling."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanscope.operators import metrics as M
from loanscope.operators import subtrees
from loanscope.operators.model import fit_forest, predict, split_thresholds, times_drawn
from loanscope.operators.neighbours import approx_neighbours, exact_neighbours
from loanscope.operators.smote import smote
from loanscope.operators.split import approx_split, holdout_quotas, sample_by_class, stratified_split
from loanscope.plans import training as T
from loanscope.schema import FEATURE_COLUMNS
from loanscope.sources.sinks import load_model, save_model

COLS = FEATURE_COLUMNS


def test_metrics_examples(spark):
    labels = [1, 1, 1, 1, 0, 0, 0, 0, 0, 0]
    for preds, exp, grid in [
        ([1, 1, 0, 0, 1, 0, 0, 0, 0, 0], (0.7, 2 / 3, 0.5), {(0, 0): 5, (0, 1): 1, (1, 0): 2, (1, 1): 2}),
        ([0] * 10, (0.6, 0.0, 0.0), {(0, 0): 6, (0, 1): 0, (1, 0): 4, (1, 1): 0}),
    ]:
        df = spark.createDataFrame(list(zip(labels, preds)), "label int, prediction int")
        r = M.classification_report(df).first()
        assert (r.accuracy, r.precision, r.recall) == pytest.approx(exp)
        got = {(x.label, x.prediction): x.n for x in M.confusion_grid(spark, df).collect()}
        assert got == grid


def test_quotas_largest_remainder():
    assert holdout_quotas({0: 20, 1: 20}, 0.3) == {0: 6, 1: 6}
    q = holdout_quotas({0: 6234, 1: 600}, 0.3)
    assert sum(q.values()) == 2051 and q == {0: 1871, 1: 180}
    assert holdout_quotas({0: 5, 1: 5}, 0.3) == {0: 2, 1: 1}


def _rows(spark, n0, n1):
    data = [(i, float(i % 7), float(i % 11), float(i % 5), float(i), float(i % 2), 0)
            for i in range(n0)]
    data += [(n0 + i, float(i), 2.0 * i, 0.0, 0.0, 0.0, 1) for i in range(n1)]
    return spark.createDataFrame(data, "row_index long, " + ", ".join(f"{c} double" for c in COLS)
                                 + ", status int")


def test_split_exact_and_partition_free(spark):
    df = _rows(spark, 20, 20)
    a = {r.row_index: r.split for r in stratified_split(df, "row_index", "status").collect()}
    b = {r.row_index: r.split for r in
         stratified_split(df.repartition(7), "row_index", "status").collect()}
    assert a == b
    per = {}
    for k, s in a.items():
        per.setdefault((k >= 20, s), 0)
        per[(k >= 20, s)] += 1
    assert per == {(False, "test"): 6, (False, "train"): 14, (True, "test"): 6, (True, "train"): 14}


def test_split_takes_the_smallest_hashes(spark, monkeypatch):
    """However few rows each step leaves, the test side is the head of each class by seeded hash."""
    from loanscope.functions.random import seeded_hash
    from loanscope.operators import split as S
    df = spark.range(5000).select(F.col("id").alias("row_index"), (F.col("id") % 3 % 2).cast("int").alias("status"))
    hashes = df.select("status", seeded_hash(123, F.col("row_index")), "row_index").collect()
    expected = set()
    for c, n in holdout_quotas({0: 3334, 1: 1666}, 0.3).items():
        expected |= {r[2] for r in sorted(r for r in hashes if r[0] == c)[:n]}
    for few in (4096, 1):
        monkeypatch.setattr(S, "FEW_ROWS", few)
        found = stratified_split(df, "row_index", "status").where("split = 'test'").collect()
        assert {r.row_index for r in found} == expected


def test_sample_keeps_class_shares(spark):
    df = _rows(spark, 900, 100)
    found = [r.status for r in sample_by_class(df, "row_index", "status", 200).collect()]
    assert (found.count(0), found.count(1)) == (180, 20)
    assert sample_by_class(df, "row_index", "status", 1000).count() == 1000


def test_bounded_forest_is_smaller(spark):
    df = spark.range(1800).select(F.col("id").alias("row_index"), *[F.rand(i).alias(c) for i, c in enumerate(COLS)],
                                  (F.rand(9) * 2).cast("int").alias("status"))
    full, bounded = (fit_forest(df, most_rows=n).stages[-1].totalNumNodes for n in (None, 60))
    assert bounded <= 5 * 2 * 60 < full


def test_split_on_feature_file(spark, sf001):
    rows = T.stratified_split_job(spark, sf001).toPandas()
    counts = rows.groupby("status").size().to_dict()
    quotas = holdout_quotas(counts, 0.3)
    tests = rows[rows.split == "test"].groupby("status").size().to_dict()
    assert tests == quotas and rows.row_index.is_unique


def test_approx_split_within_bounds(spark, sf001):
    rows = T.approx_stratified_split(spark, sf001).toPandas()
    for c, g in rows.groupby("status"):
        n = len(g)
        t = (g.split == "test").sum()
        assert abs(t - 0.3 * n) <= 4 * math.sqrt(0.21 * n) + 1


def test_smote_fixture(spark):
    df = _rows(spark, 20, 6)
    out = smote(spark, df, "row_index", "status", COLS, seed=123).toPandas()
    new = out[out.synthetic]
    assert len(new) == 14 and set(new.status) == {1}
    assert sorted(new.row_index) == list(range(26, 40))
    assert np.allclose(new.years_on_the_job, 2 * new.age)
    assert ((new.age >= 0) & (new.age <= 5)).all()
    again = smote(spark, df.repartition(5), "row_index", "status", COLS, seed=123).toPandas()
    assert sorted(map(tuple, again.round(9).values.tolist())) == \
        sorted(map(tuple, out.round(9).values.tolist()))


def test_smote_rejects_tiny_class_and_keeps_balanced(spark):
    with pytest.raises(ValueError):
        smote(spark, _rows(spark, 20, 5), "row_index", "status", COLS)
    out = smote(spark, _rows(spark, 8, 8), "row_index", "status", COLS)
    assert out.where("synthetic").count() == 0 and out.count() == 16


def _brute(points, keys, k=5):
    d = np.sqrt(((points[:, None, :] - points[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    return {keys[i]: [int(keys[j]) for j in np.lexsort((keys, d[i]))[:k]]
            for i in range(len(keys))}


def test_exact_neighbours_with_ties_and_copies(spark):
    rng = np.random.default_rng(5)
    pts = np.round(rng.normal(size=(700, 5)) * [1, 3, 50, 8, 0.5], 0)
    pts[100:110] = pts[0]
    keys = np.arange(700)
    df = spark.createDataFrame([(int(k), *map(float, p), 1) for k, p in zip(keys, pts)],
                               "row_index long, " + ", ".join(f"{c} double" for c in COLS)
                               + ", status int")
    got = {}
    for r in exact_neighbours(df, "row_index", "status", COLS, leaf_rows=32).collect():
        got.setdefault(r.row_key, {})[r.rank] = r.neighbour_key
    got = {k: [v[i] for i in range(1, 6)] for k, v in got.items()}
    assert got == _brute(pts, keys)


@pytest.mark.parametrize("cell_rows", [40, 300])
def test_exact_neighbours_across_cells(spark, cell_rows):
    """Clusters, lines of equal values and one point held by half of the rows, cut into many cells."""
    rng = np.random.default_rng(8)
    pts = np.concatenate([rng.normal(c, 1, (250, 5)) for c in (0, 3, 40)] + [np.round(rng.normal(0, 2, (250, 5)))])
    pts = np.concatenate([pts, np.repeat(pts[:1], 900, axis=0)])
    pts[300:400, 1:] = 7.0
    labels = np.arange(len(pts)) % 2
    df = spark.createDataFrame([(int(i), *map(float, p), int(c)) for i, (p, c) in enumerate(zip(pts, labels))],
                               "row_index long, " + ", ".join(f"{c} double" for c in COLS) + ", status int")
    got = {}
    for r in exact_neighbours(df, "row_index", "status", COLS, leaf_rows=8, cell_rows=cell_rows).collect():
        got.setdefault(r.row_key, {})[r.rank] = r.neighbour_key
    for c in (0, 1):
        keys = np.flatnonzero(labels == c)
        assert {k: [got[k][i] for i in range(1, 6)] for k in keys} == _brute(pts[keys], keys)


def test_leaves_stay_small_however_large_the_cell():
    from loanscope.operators.kdtree import Cell
    rng = np.random.default_rng(2)
    for n in (60, 3_000, 200_000):
        cell = Cell(np.round(rng.normal(size=(n, 5)), 2), 48)
        assert np.diff(cell.edges).max() <= 96 and sorted(cell.order) == list(range(n))


def test_approx_neighbours_quality(spark, sf001):
    minority = T.filled_feature_rows(spark, sf001).where("status = 1")
    pdf = minority.toPandas()
    pts, keys = pdf[COLS].to_numpy(), pdf.row_index.to_numpy()
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    r5 = dict(zip(keys, np.sort(d, axis=1)[:, 4]))
    got = approx_neighbours(minority, "row_index", "status", COLS).toPandas()
    assert (got.row_key != got.neighbour_key).all()
    assert not got.duplicated(["row_key", "neighbour_key"]).any()
    good = (got.distance <= got.row_key.map(r5) + 1e-9).mean()
    full = (got.groupby("row_key").size() == 5).sum() / len(keys)
    assert good >= 0.9 and full >= 0.95


def test_class_counts_and_baseline(spark, sf001):
    counts = {r.status: (r.n, r.deficit) for r in T.class_counts_job(spark, sf001).collect()}
    largest = max(n for n, _ in counts.values())
    assert all(d == largest - n for n, d in counts.values())
    b = T.baseline_metrics(spark, sf001).first()
    assert b.fp == 0 and b.tp == 0 and b.precision == 0.0 and b.recall == 0.0
    grid = T.baseline_confusion_matrix(spark, sf001).collect()
    assert len(grid) == 4 and sum(r.n for r in grid) == sum(n for n, _ in counts.values())


def test_incomplete_rows_list_null_columns(spark, sf001):
    rows = T.incomplete_scoring_rows(spark, sf001).collect()
    raw = T.feature_file(spark, sf001).toPandas().set_index("row_index")
    for r in rows[:200]:
        nulls = [c for c in raw.columns if raw.loc[r.row_index, c] is None
                 or (isinstance(raw.loc[r.row_index, c], float) and math.isnan(raw.loc[r.row_index, c]))]
        assert r.null_columns == nulls
    complete = T.complete_rows(T.feature_file(spark, sf001)).count()
    assert complete + len(rows) == len(raw)


def _noisy_rows(spark, n):
    df = spark.range(n).select(F.col("id").alias("row_index"), *[F.floor(F.rand(i) * 8).alias(c) for i, c in enumerate(COLS)])
    return df.withColumn("status", ((F.col(COLS[0]) > 3) & (F.col(COLS[1]) > 1)).cast("int")).checkpoint()


def test_binned_forest_does_not_depend_on_partitions(spark):
    """Rows in the same bins are fitted as one; how the table is partitioned changes neither forest nor partition size."""
    df = _noisy_rows(spark, 6000)
    models = [fit_forest(df.repartition(n), plain_rows=0) for n in (1, 7)]
    assert len({m.stages[-1].toDebugString.split("\n", 1)[1] for m in models}) == 1
    scored = predict(models[0], df)
    assert scored.columns == [*df.columns, "prediction"]
    assert scored.where("prediction = status").count() > 0.97 * 6000


def test_large_forest_is_fully_grown_in_bounded_parts(spark, tmp_path):
    """Even labels without any pattern are told apart, by trees of which no process holds more than a part."""
    df = spark.range(4000).select(F.col("id").alias("row_index"), *[F.floor(F.rand(i) * 100).alias(c) for i, c in enumerate(COLS)],
                                  (F.rand(9) < 0.5).cast("int").alias("status")).checkpoint()
    forest = fit_forest(df, plain_rows=0)
    save_model(forest, str(tmp_path / "model"))
    loaded = load_model(str(tmp_path / "model"), spark)
    assert max(tree.totalNumNodes for tree in loaded.stages[2:]) <= 3 and loaded.below.count() <= 10
    scored = predict(loaded, df.unionByName(df))
    assert scored.count() == 8000 and scored.where("prediction = status").count() > 0.9 * 8000
    assert scored.exceptAll(predict(forest, df.unionByName(df))).count() == 0


def test_subtree_leaves_are_pure():
    rng = np.random.default_rng(4)
    x = np.unique(rng.integers(0, 128, (3000, 3)).astype(np.uint8), axis=0)
    labels, weights, order = rng.integers(0, 3, len(x)), rng.integers(1, 5, len(x)), rng.permutation(len(x))
    tree = subtrees.grow(x, labels, weights, 3, 2, [1])
    assert (subtrees.shares_of(tree, x)[np.arange(len(x)), labels] == 1).all()
    again = subtrees.grow(x[order], labels[order], weights[order], 3, 2, [1])
    assert all((a == b).all() for a, b in zip(tree, again))


def test_split_thresholds():
    """A frequent value gets a bin of its own; few values are all kept apart."""
    values = np.concatenate([np.full(5000, 3.0), np.linspace(0, 6, 5001)])
    found = np.array(split_thresholds(values))
    assert len(found) < 128 and ((found > 2.9) & (found < 3)).any() and ((found > 3) & (found < 3.1)).any()
    assert split_thresholds(np.array([1.0, 2.0, 2.0, 5.0])) == [1.5, 3.5] and split_thresholds(np.ones(3)) == [0.0]


def test_bootstrap_draws(spark):
    drawn = spark.range(20000).select(times_drawn(123, 2, "id").alias("n")).agg(F.avg("n"), F.var_samp("n")).first()
    assert drawn[0] == pytest.approx(1, abs=0.03) and drawn[1] == pytest.approx(1, abs=0.05)
