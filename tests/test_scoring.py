"""The saved forest: laws of training and agreement of every scoring path."""

import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanscope.operators import smote as smote_module
from loanscope.operators.features import parsed_date
from loanscope.operators.snapshot import latest_snapshot, month_end_snapshots
from loanscope.plans import training as T
from loanscope.sources.sinks import load_model


@pytest.fixture(scope="module")
def trained(spark, sf0001):
    path = T.default_model_path(spark, sf0001)
    report = T.train_and_evaluate(spark, sf0001, path).first()
    return path, report


def test_training_laws(trained):
    _, r = trained
    assert r.tn + r.fp + r.fn + r.tp == r.n_test
    assert r.n_train + r.n_test == r.n_balanced
    assert r.tn + r.fp == r.n_test // 2 or r.tn + r.fp == (r.n_test + 1) // 2
    assert r.accuracy == pytest.approx((r.tn + r.tp) / r.n_test) and r.accuracy > 0.5


def test_existing_model_is_kept(spark, sf0001, trained):
    path, _ = trained
    before = load_model(path).stages[-1].uid
    T.train_and_evaluate(spark, sf0001, path).collect()
    assert load_model(path).stages[-1].uid == before


def test_split_first_and_untouched(spark, sf0001, trained):
    r = T.train_split_first(spark, sf0001).first()
    assert r.tn + r.fp + r.fn + r.tp == r.n_test and r.n_train == r.n_balanced
    path, _ = trained
    u = T.evaluate_untouched(spark, sf0001, path).first()
    kept = T.complete_rows(T.feature_file(spark, sf0001))
    assert u.n == kept.count() and u.tn + u.fp == kept.where("status = 0").count()


def test_failed_fit_resumes_from_balanced_rows(spark, sf0001, tmp_path, monkeypatch):
    path, searches = str(tmp_path / "model"), []
    search = smote_module.exact_neighbours
    monkeypatch.setattr(smote_module, "exact_neighbours", lambda *a, **b: searches.append(1) or search(*a, **b))
    with monkeypatch.context() as failing:
        failing.setattr(T, "fit_forest", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            T.train_and_evaluate(spark, sf0001, path)
    resumed = T.train_and_evaluate(spark, sf0001, path).first()
    assert len(searches) == 1
    assert resumed == T.train_and_evaluate(spark, sf0001, str(tmp_path / "other")).first()


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_month_ends_equal_snapshots_of_loans_known_by_then(spark, request, tables):
    loans = spark.read.parquet(request.getfixturevalue(tables) + "/loan_history.parquet")
    found = month_end_snapshots(loans, "2019-11-30", "2020-03-31").toPandas()
    assert sorted(found.month_end.astype(str).unique()) == ["2019-11-30", "2019-12-31", "2020-01-31", "2020-02-29", "2020-03-31"]
    for day in ("2019-11-30", "2020-02-29", "2020-03-31"):
        known = loans.where(parsed_date(loans, "loan_date", "default") <= F.lit(day).cast("date"))
        plain = latest_snapshot(known, day).toPandas().sort_values("id").reset_index(drop=True)
        own = found[found.month_end.astype(str) == day].drop(columns="month_end").sort_values("id").reset_index(drop=True)
        pd.testing.assert_frame_equal(own, plain, rtol=1e-9)
