"""CSV files on disk read like the drop lines they were written from."""

import os
import tempfile

from pyspark.sql import functions as F
from loanscope.plans.training import feature_file
from loanscope.schema import FEATURE_FILE_SCHEMA
from loanscope.sources.csv_files import read_feature_csv
from tests.helpers import assert_same_rows


def _write_drop_files(spark, lines, folder):
    """Write each drop file's lines, in order, as one CSV text file."""
    names = [r.file_name for r in lines.select("file_name").distinct().collect()]
    for name in names:
        text = (lines.where(F.col("file_name") == name).orderBy("line_no")
                .where(F.trim(F.regexp_replace("line", "\r$", "")) != "")
                .select(F.regexp_replace("line", "\r$", "").alias("value")))
        text.coalesce(1).write.text(os.path.join(folder, name))
    return names


def test_feature_csv_round_trip(spark, sf0001):
    rows = feature_file(spark, sf0001).drop("row_index")
    folder = tempfile.mkdtemp(prefix="feature-csv-")
    rows.write.option("header", "true").option("nullValue", "NA").csv(folder + "/f")
    back = read_feature_csv(spark, folder + "/f").toPandas()
    assert_same_rows(back, rows.toPandas(), [f.name for f in FEATURE_FILE_SCHEMA.fields])
