"""Request parsing, lookups and responses."""

import re

import pytest
from loanscope.plans.features import saved_snapshot, snapshot_of


def test_lookups_read_only_files_with_requested_ids(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as many files as partitions
    written = saved_snapshot(spark, sf0001, "2021-06-30")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert saved_snapshot(spark, sf0001, "2021-06-30") == written
    every = spark.read.parquet(written)
    ids = sorted(r.id for r in every.select("id").collect())
    for wanted in ([ids[0]], [ids[-1], None], [ids[0], ids[-1], ids[len(ids) // 2]], [ids[0] - 1], []):
        asked = spark.createDataFrame([(i,) for i in wanted], "id long")
        part = snapshot_of(spark, written, asked)
        known = [i for i in wanted if i in ids]
        assert len(part.inputFiles()) <= len(known)
        assert sorted(r.id for r in part.join(asked, "id", "left_semi").collect()) == sorted(known)
    assert len(every.inputFiles()) > 2
