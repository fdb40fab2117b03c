"""Feature table, per-feature jobs and the snapshot against direct SQL."""

import re

import pytest
from pyspark.sql import functions as F

from loanscope.operators import scan
from loanscope.operators.features import loan_features
from loanscope.plans import features as P
from loanscope.plans import oracle
from tests.helpers import assert_same_rows, duck

COLS = ["loan_id", "id", "age", "years_on_the_job", "nb_previous_loans",
        "avg_amount_loans_previous", "flag_own_car", "status"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_default_features_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    got = P.feature_table(spark, d).toPandas()
    exp = duck(d, oracle.default_features_sql())
    assert_same_rows(got, exp, COLS)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clamped_features_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    got = P.feature_table(spark, d, "clamped").toPandas()
    exp = duck(d, oracle.clamped_features_sql())
    assert_same_rows(got, exp, COLS)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_snapshot_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    got = P.latest_features_snapshot(spark, d).toPandas()
    exp = duck(d, oracle.snapshot_sql())
    assert_same_rows(got, exp)


def test_running_totals_of_whole_and_cut_groups(spark, monkeypatch):
    """One group holds half of the rows; totals are the same whether groups are cut or not."""
    rows = [(0 if i % 2 else i % 40, i * 7919 % 500, i, i % 11) for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, day int, key int, value int")
    expected, sums = {}, {}
    for g, _, key, value in sorted(rows):
        sums[g] = sums.get(g, 0) + value
        expected[key] = sums[g]
    for whole in (1 << 20, 30, 0):
        monkeypatch.setattr(scan, "WHOLE_ROWS", whole)
        found = scan.running_totals(df, ["g"], ["day"], ["key"], {"total": F.col("value")})
        assert {r.key: r.total for r in found.collect()} == expected


def test_features_shuffle_loans_once(spark, sf0001):
    """The finished plan moves whole loan rows once; other exchanges only count loans per borrower."""
    found = loan_features(spark.read.parquet(f"{sf0001}/loan_history.parquet"), as_of="2022-01-01")
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len([line for line in plan.splitlines() if re.search(r"\bExchange hashpartitioning", line)]) <= 2
