"""Jobs whose result plain SQL can state, compared with that SQL on DuckDB."""

import pytest

from loanscope.plans import features, oracle, training
from tests.helpers import assert_same_rows, duck

CASES = {
    "previous_loan_count": (features.previous_loan_count, oracle.previous_loan_count_sql),
    "loan_sequence": (features.loan_sequence, oracle.loan_sequence_sql),
    "running_avg_amount": (features.running_avg_amount, oracle.running_avg_amount_sql),
    "parse_loan_dates": (features.parse_loan_dates, oracle.parse_loan_dates_sql),
    "age_and_tenure": (features.age_and_tenure, oracle.age_and_tenure_sql),
    "encode_car_flag": (features.encode_car_flag_job, oracle.encode_car_flag_sql),
    "training_input": (features.training_input, oracle.training_input_sql),
    "borrower_feature_rows": (features.borrower_feature_rows, oracle.borrower_feature_rows_sql),
    "export_features_csv": (features.export_features_csv, oracle.export_features_csv_sql),
    "profile_differences": (features.profile_differences, oracle.profile_differences_sql),
    "loan_history_quality": (features.loan_history_quality, oracle.loan_history_quality_sql),
    "class_counts": (training.class_counts_job, oracle.class_counts_sql),
    "baseline_metrics": (training.baseline_metrics, oracle.baseline_metrics_sql),
    "baseline_confusion_matrix": (training.baseline_confusion_matrix,
                                  oracle.baseline_confusion_matrix_sql),
}


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    job, sql = CASES[name]
    got = job(spark, d).toPandas()
    exp = duck(d, sql())
    assert list(got.columns) == list(exp.columns)
    if name == "export_features_csv":
        # Rows tying on every sort key may take either line; lines are 1..n.
        assert sorted(got["line"]) == list(range(1, len(exp) + 1))
        got, exp = got.drop(columns="line"), exp.drop(columns="line")
    assert_same_rows(got, exp)
