"""Outputs are versioned and never deleted; stream batches are written once."""

import os
import tempfile

import pytest

from loanscope.sources.sinks import read_table, table_exists, versions, write_table


def test_versioned_writes_keep_old_versions(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="sinks-"), "out")
    assert not table_exists(spark, root)
    with pytest.raises(FileNotFoundError):
        read_table(spark, root)
    write_table(spark.range(3), root, force=False)
    write_table(spark.range(5), root, force=False)
    assert versions(spark, root) == [1] and read_table(spark, root).count() == 3
    write_table(spark.range(7), root, force=True)
    assert versions(spark, root) == [1, 2] and read_table(spark, root).count() == 7
    assert spark.read.parquet(root + "/v=1").count() == 3
