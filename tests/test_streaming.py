"""Stream jobs over several arriving files, with retries and a restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from loanscope.operators.snapshot import latest_snapshot
from loanscope.operators.features import loan_features
from loanscope.plans import training as T
from loanscope.plans.features import loans
from loanscope.streaming import features as SF
from loanscope.streaming import snapshot as SS
from tests.helpers import assert_same_rows


def _drop_files(df, folder, parts):
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i:03d}"))


def _split_by_position(spark, df, n):
    ranked = df.withColumn("__k", F.monotonically_increasing_id())
    edges = [r[0] for r in ranked.select(F.percentile_approx("__k", [i / n for i in range(1, n)]))
             .collect()][0]
    bounds = [None, *edges, None]
    out = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("__k") > lo)
        if hi is not None:
            cond = cond & (F.col("__k") <= hi)
        out.append(ranked.where(cond).drop("__k"))
    return out


def test_snapshot_stream_equals_batch(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-snap-")
    src = os.path.join(work, "in")
    _drop_files(loans(spark, sf0001), src, _split_by_position(spark, loans(spark, sf0001), 4))
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    stream = SS.loan_stream(spark, src + "/*", max_files_per_trigger=1)
    SS.start_snapshot_stream(spark, stream, out, ck, "2022-01-01").awaitTermination()
    got = SS.current_snapshot(spark, out).toPandas()
    exp = latest_snapshot(loans(spark, sf0001), "2022-01-01").toPandas()
    assert_same_rows(got, exp)


def test_feature_stream_revises_rows(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-feat-")
    src = os.path.join(work, "in")
    _drop_files(loans(spark, sf0001), src, _split_by_position(spark, loans(spark, sf0001), 3))
    hist, rev, tails, ck = (os.path.join(work, x) for x in ("hist", "rev", "tails", "ck"))
    stream = SS.loan_stream(spark, src + "/*", max_files_per_trigger=1)
    SF.start_feature_stream(spark, stream, hist, rev, tails, ck, "2022-01-01").awaitTermination()
    got = SF.current_features(spark, rev).toPandas()
    exp = loan_features(loans(spark, sf0001), "default", "2022-01-01").toPandas()
    assert_same_rows(got, exp)


@pytest.fixture(scope="module")
def model_path(spark, sf0001):
    path = T.default_model_path(spark, sf0001)
    T.train_and_evaluate(spark, sf0001, path).collect()
    return path
