"""Drift, backtests and answers from a feature file, against plain versions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanscope.operators.drift import distribution_distances
from loanscope.plans.features import feature_table
from loanscope.plans.serving import answered, file_vectors, serve_feature_file
from loanscope.plans.validation import backtest_by_year, error_rates_by_group, feature_drift, group_error_rates
from loanscope.schema import FEATURE_COLUMNS


def distance(a, b):
    a, b = (np.sort([x for x in v if x is not None and not math.isnan(x)]) for v in (a, b))
    if not len(a) or not len(b):
        return None
    at = np.concatenate([a, b])
    return np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()


def test_distances_with_missing_values(spark):
    a = [(1.0, None), (2.0, None), (2.0, float("nan")), (None, None), (float("nan"), None)]
    b = [(2.0, 1.0), (3.0, 2.0)]
    tables = [spark.createDataFrame(t, "x double, y double") for t in (a, b)]
    rows = {r.feature: tuple(r)[1:] for r in distribution_distances(*tables, ["x", "y"]).collect()}
    assert rows["x"] == (3, 2, 2, 0, pytest.approx(0.5))
    assert rows["y"] == (0, 2, 5, 0, None)
    same = distribution_distances(tables[0], tables[0].union(tables[0]), ["x"]).first()
    assert same.distance == 0
    nothing = distribution_distances(tables[0].limit(0), tables[1].limit(0), ["x"]).collect()
    assert [tuple(r) for r in nothing] == [("x", 0, 0, 0, 0, None)]


def test_feature_drift_against_sorted_values(spark, sf0001):
    trained = feature_table(spark, sf0001).select(*FEATURE_COLUMNS).toPandas().astype(float)
    other = spark.read.parquet(sf0001 + "/feature_rows.parquet").select(*FEATURE_COLUMNS).toPandas().astype(float)
    rows = feature_drift(spark, sf0001).collect()
    assert sorted(r.feature for r in rows) == sorted(FEATURE_COLUMNS)
    for r in rows:
        a, b = trained[r.feature], other[r.feature]
        assert (r.n_trained, r.n_file) == (a.notna().sum(), b.notna().sum())
        assert (r.missing_trained, r.missing_file) == (a.isna().sum(), b.isna().sum())
        assert r.distance == pytest.approx(distance(a, b), abs=1e-9)


def test_backtest_counts(spark, sf0001):
    loans = spark.read.parquet(sf0001 + "/loan_history.parquet")
    day = F.expr("try_to_date(trim(loan_date), 'yyyy-MM-dd')")
    by_year = {r.y: (r.n, r.bad) for r in loans.groupBy(F.year(day).alias("y")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == 1).alias("bad")).collect() if r.y}
    (row,) = backtest_by_year(spark, sf0001, years=(2020,)).collect()
    assert row.n_train == sum(n for y, (n, _) in by_year.items() if y < 2020)
    assert (row.n_test, row.fn + row.tp) == by_year[2020]
    assert row.tn + row.fp + row.fn + row.tp == row.n_test
    assert row.accuracy == pytest.approx((row.tn + row.tp) / row.n_test)


def test_vector_with_most_previous_loans(spark):
    rows = [(7, 0, 30.0, 1.0, 2.0, 5.0, 1.0), (7, 2, 31.0, None, 3.0, 6.0, 1.0), (7, 1, 32.0, float("nan"), 3.0, 7.0, 0.0),
            (None, 3, 1.0, 1.0, 9.0, 1.0, 1.0), (8, 4, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "id long, row_index long, age double, years_on_the_job double, "
                                     "nb_previous_loans double, avg_amount_loans_previous double, flag_own_car double")
    found = {r.id: [r[c] for c in FEATURE_COLUMNS] for r in file_vectors(df).collect()}
    assert found == {7: [32.0, 0.0, 3.0, 7.0, 0.0], 8: [0.0] * 5}


def test_answers_keep_order_and_repeats(spark):
    asked = [(1, "get_features", 0, 7), (1, "get_features", 1, 5), (1, "get_features", 2, 7), (2, "predict", 0, 6),
             (2, "predict", 1, 7), (2, "predict", 2, 5), (2, "predict", 3, 6), (3, "predict", None, None),
             (4, "get_features", None, None)]
    elements = spark.createDataFrame(asked, "request_id long, endpoint string, pos int, id long")
    scored = spark.createDataFrame([(7, 1.0, 2.0, 3.0, 4.0, 0.0, 1)],
                                   "id long, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS) + ", prediction int")
    found = {r.request_id: tuple(r)[2:] for r in answered(elements, scored).collect()}
    assert found == {1: ({7: [1.0, 2.0, 3.0, 4.0, 0.0], 5: []}, None, None), 2: (None, {7: 1}, [6, 5, 6]),
                     3: (None, {}, []), 4: ({}, None, None)}


def test_serving_needs_its_model(spark, sf0001, tmp_path):
    with pytest.raises(FileNotFoundError):
        serve_feature_file(spark, sf0001, model_path=str(tmp_path / "none"))


def test_group_error_rates_by_hand(spark):
    rows = [("F", None, 0, 0), ("F", "x", 0, 1), ("F", "x", 1, 1), ("M", "x", 1, 0), (None, " x", 0, 0), (None, "X", 0, 0)]
    scored = spark.createDataFrame(rows, "sex string, work string, status int, prediction int")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in group_error_rates(scored, ("sex", "work")).collect()}
    assert found == {
        ("sex", "F"): (3, 1, 2, 0.5, 0.0, pytest.approx(0.5)), ("sex", "M"): (1, 1, 0, None, 1.0, pytest.approx(1.5)),
        ("sex", None): (2, 0, 0, 0.0, None, pytest.approx(1.5)), ("work", None): (1, 0, 0, 0.0, None, pytest.approx(1.5)),
        ("work", "x"): (3, 2, 2, 1.0, 0.5, pytest.approx(0.5)), ("work", " x"): (1, 0, 0, 0.0, None, pytest.approx(1.5)),
        ("work", "X"): (1, 0, 0, 0.0, None, pytest.approx(1.5))}
    refused = group_error_rates(scored.withColumn("prediction", F.lit(1)), ("sex",)).collect()
    assert {r.approval_ratio for r in refused} == {None}
    assert group_error_rates(scored.limit(0), ("sex",)).count() == 0


def test_group_totals_match_the_backtest(spark, sf0001):
    (year,) = backtest_by_year(spark, sf0001, years=(2021,)).collect()
    totals = error_rates_by_group(spark, sf0001).groupBy("attribute").agg(
        F.sum("n").alias("n"), F.sum("n_bad").alias("bad"), F.sum("n_refused").alias("refused")).collect()
    assert len(totals) == 3
    assert {tuple(r)[1:] for r in totals} == {(year.n_test, year.fn + year.tp, year.fp + year.tp)}
