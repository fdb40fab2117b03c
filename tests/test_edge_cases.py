"""Hand-made loan rows pinning ties, missing values and both profiles."""

import pytest
from pyspark.sql import functions as F

from loanscope.operators.features import loan_features
from loanscope.schema import LOAN_HISTORY_SCHEMA

# Made-up loans for the test: (loan_id, id, flag_own_car, status, birthday,
# job_start_date, loan_date, loan_amount).
EDGE_ROWS = [
    (1, 10, "N", 0, "1970-06-15", "2021-06-01", "2021-03-01", 300.0),
    (2, 10, "N", 0, "1970-06-15", "2021-06-01", "2021-01-01", 100.0),
    (3, 10, "N", 1, "1970-06-15", "2021-06-01", "2021-01-01", 200.0),
    (4, 20, "Y", 0, "1982-01-08", None, "2020-05-05", None),
    (5, 20, "Y", 0, "1982-01-08", None, "2020-06-05", 50.0),
    (6, 20, "Y", 1, "1982-01-08", None, "2020-07-05", None),
    (7, 30, None, 0, "2022-01-02", "2030-01-01", None, 80.0),
    (8, 30, None, 0, "2022-01-02", "2030-01-01", "2021-02-02", 40.0),
    (9, 40, "n", 0, "junk", "3021-01-01", "2021-09-09", 10.0),
    (10, None, "N", 0, "1990-01-01", "2015-01-01", "2021-04-04", 70.0),
]

N = None
EXPECTED = {
    "default": {1: (51, 0, 2, 200, 0), 2: (51, 0, 0, 100, 0), 3: (51, 0, 1, 150, 0),
                4: (40, N, 0, N, 1), 5: (40, N, 1, 50, 1), 6: (40, N, 2, 50, 1),
                7: (-1, -9, N, 60, 1), 8: (-1, -9, 0, 40, 1), 9: (N, N, 0, 10, 1),
                10: (32, 7, N, N, 0)},
    "clamped": {1: (51, 0, 2, 200, 0), 2: (51, 0, 0, 100, 0), 3: (51, 0, 1, 150, 0),
                4: (40, N, 0, N, 1), 5: (40, N, 1, 50, 1), 6: (40, N, 2, 50, 1),
                7: (N, N, 0, 80, 1), 8: (N, N, 1, 60, 1), 9: (N, N, 0, 10, 1),
                10: (32, 7, 0, 70, 0)},
}


def edge_loans(spark):
    full = []
    for loan_id, bid, flag, status, bd, js, ld, amount in EDGE_ROWS:
        row = dict.fromkeys(LOAN_HISTORY_SCHEMA.names)
        row.update(loan_id=loan_id, id=bid, flag_own_car=flag, status=status, birthday=bd,
                   job_start_date=js, loan_date=ld, loan_amount=amount)
        full.append(tuple(row[n] for n in LOAN_HISTORY_SCHEMA.names))
    return spark.createDataFrame(full, LOAN_HISTORY_SCHEMA)


@pytest.mark.parametrize("profile", ["default", "clamped"])
def test_edge_features(spark, profile):
    got = {r.loan_id: (r.age, r.years_on_the_job, r.nb_previous_loans,
                       r.avg_amount_loans_previous, r.flag_own_car)
           for r in loan_features(edge_loans(spark), profile, "2022-01-01").collect()}
    assert got == EXPECTED[profile]


def test_hot_borrower_split_across_chunks(spark):
    """A borrower whose loans span many chunks gets the same counts as one window."""
    from loanscope.operators import features as feat
    rows = []
    for i in range(3000):
        row = dict.fromkeys(LOAN_HISTORY_SCHEMA.names)
        row.update(loan_id=(i * 7919) % 3001 * (1 << 10), id=1, flag_own_car="N", status=0,
                   birthday="1990-01-01", job_start_date="2010-01-01",
                   loan_date=f"2021-0{1 + i % 9}-1{i % 10}", loan_amount=float(i % 13))
        rows.append(tuple(row[n] for n in LOAN_HISTORY_SCHEMA.names))
    df = spark.createDataFrame(rows, LOAN_HISTORY_SCHEMA)
    old = feat.CHUNK_SHIFT
    feat.CHUNK_SHIFT = 12
    try:
        got = {r.loan_id: (r.nb_previous_loans, round(r.avg_amount_loans_previous, 9))
               for r in loan_features(df, "default", "2022-01-01").collect()}
    finally:
        feat.CHUNK_SHIFT = old
    ordered = sorted(rows, key=lambda r: (r[22], r[0]))
    total, expected = 0.0, {}
    for i, r in enumerate(ordered):
        total += r[23]
        expected[r[0]] = (i, round(total / (i + 1), 9))
    assert got == expected


def test_iso_dates_are_read_without_a_slow_pattern_parser(spark):
    from loanscope.functions.dates import parse_iso_date
    expected = {"2020-02-29": "2020-02-29", " 2019-01-01 ": "2019-01-01", "0000-01-01": "0000-01-01", "9999-12-31": "9999-12-31",
                "2019-02-29": None, "2019-13-01": None, "2019-01-01\n": None, "\t2019-01-01": None, "2019-1-1": None,
                "2019-01-01T00": None, "19900517": None, "NA": None, "": None}
    texts = spark.createDataFrame([(t,) for t in expected], "text string")
    read = texts.select("text", parse_iso_date(F.col("text")).cast("string").alias("day"))
    assert {r.text: r.day for r in read.collect()} == expected
    assert "gettimestamp" not in read._jdf.queryExecution().optimizedPlan().toString().lower()
