"""Jobs over tables stored as folders of part files, long rows, and unusual texts."""

import os
import tempfile

import pytest
from loanscope.operators.neighbours import approx_neighbours, exact_neighbours
from loanscope.plans import features as FE
from loanscope.plans import training as T
from loanscope.sources.csv_files import read_feature_csv
from loanscope.sources.sinks import read_table, versions, write_table
from loanscope.sources.tables import file_order


@pytest.fixture(scope="module")
def folders(spark, sf0001):
    root = tempfile.mkdtemp(prefix="folders-")
    for name in ("loan_history", "loan_csv_lines", "request_log", "feature_rows"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_part_files_in_number_order():
    names = [f"a/part-{n}.csv" for n in (99998, 99999, 100000, 100001)]
    assert sorted(reversed(names), key=file_order) == names


def test_export_lines_follow_the_order(spark, sf0001):
    rows = FE.export_features_csv(spark, sf0001).orderBy("line").collect()
    assert [r.line for r in rows] == list(range(1, len(rows) + 1))
    ids = [r.id for r in rows if r.id is not None]
    assert ids == sorted(ids) and all(r.id is None for r in rows[len(ids):])


def test_feature_csv_with_its_own_columns(spark):
    folder = tempfile.mkdtemp(prefix="own-columns-")
    rows = [(i, float(i), "x" if i % 3 else None) for i in range(50)]
    spark.createDataFrame(rows, "id long, age double, note string").repartition(4).write.option("header", "true").csv(folder + "/f")
    back = read_feature_csv(spark, folder + "/f", own_columns=True)
    assert back.columns == ["row_index", "id", "age", "note"]
    assert sorted(r.row_index for r in back.collect()) == list(range(50))
    assert T.complete_rows(back, back.columns).count() == len([r for r in rows if r[2]])


def test_only_finished_versions_count(spark):
    root = tempfile.mkdtemp(prefix="versions-") + "/out"
    write_table(spark.range(3), root)
    os.makedirs(root + "/v=2")  # as an interrupted write leaves it
    assert versions(spark, root) == [1] and read_table(spark, root).count() == 3
    write_table(spark.range(5), root)
    assert versions(spark, root) == [1, 3] and read_table(spark, root).count() == 5


def test_near_neighbours_on_a_large_class(spark, sf001):
    rows = T.filled_feature_rows(spark, sf001).where("status = 0")
    exact = exact_neighbours(rows, "row_index", "status", T.FEATURE_COLUMNS).toPandas()
    near = approx_neighbours(rows, "row_index", "status", T.FEATURE_COLUMNS).toPandas()
    bound = exact.groupby("row_key").distance.max()
    assert (near.distance <= near.row_key.map(bound) * (1 + 1e-9)).mean() >= 0.9
    assert (near.groupby("row_key").size() == 5).mean() >= 0.95
    none = rows.where("status = 7")
    assert exact_neighbours(none, "row_index", "status", T.FEATURE_COLUMNS).count() == 0
