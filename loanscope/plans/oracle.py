"""Direct SQL statements of what some jobs return, for checking them.

Each statement is plain SQL over the input tables registered as views under
their own names (loan_history, feature_rows, request_log, loan_csv_lines),
valued at 2022-01-01. They spell the results out with ordinary window and
aggregate queries, so an independent engine can recompute them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def statement(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


FEATURE_COLS = ("loan_id, id, age, years_on_the_job, nb_previous_loans, "
                "avg_amount_loans_previous, flag_own_car, status")


def default_features_sql() -> str:
    return f"SELECT {FEATURE_COLS} FROM ({statement('default_loan_features')})"


def clamped_features_sql() -> str:
    return statement("clamped_loan_features")


def snapshot_sql() -> str:
    return (f"WITH features AS ({statement('default_loan_features')}) "
            + statement("latest_features_snapshot"))


def parsed_requests_sql() -> str:
    return statement("parsed_requests")


def _with_snapshot() -> str:
    return (f"WITH features AS ({statement('default_loan_features')}), "
            f"snap AS ({statement('latest_features_snapshot')}), "
            f"parsed AS ({statement('parsed_requests')}) ")


def lookup_features_sql() -> str:
    return _with_snapshot() + """
SELECT p.request_id, p.pos, p.id,
       CASE WHEN s.id IS NULL THEN CAST([] AS DOUBLE[])
            ELSE [s.age, s.years_on_the_job, s.nb_previous_loans,
                  s.avg_amount_loans_previous, s.flag_own_car] END AS features
FROM parsed p LEFT JOIN snap s ON p.id = s.id
WHERE p.endpoint = 'get_features' AND p.valid AND p.pos IS NOT NULL"""


def unknown_requested_ids_sql() -> str:
    return _with_snapshot() + """
SELECT p.request_id, p.endpoint, p.pos, p.id
FROM parsed p
WHERE p.valid AND p.pos IS NOT NULL AND p.id NOT IN (SELECT id FROM snap)"""


def _features(sql_name: str = "default_loan_features", source: str = "loan_history") -> str:
    sql = statement(sql_name)
    return sql.replace("FROM loan_history", f"FROM {source}")


_DISTINCT_LOANS = "(SELECT DISTINCT * FROM loan_history)"

_DATE = ("CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
         "THEN try_strptime(trim({c}), '%Y-%m-%d')::DATE END")


def previous_loan_count_sql() -> str:
    return f"SELECT loan_id, id, nb_previous_loans FROM ({_features()})"


def loan_sequence_sql() -> str:
    return f"SELECT loan_id, id, nb_previous_loans AS loan_seq FROM ({_features('clamped_loan_features')})"


def running_avg_amount_sql() -> str:
    return f"SELECT loan_id, id, avg_amount_loans_previous FROM ({_features()})"


def parse_loan_dates_sql() -> str:
    return (f"SELECT loan_id, {_DATE.format(c='birthday')} AS birthday, "
            f"{_DATE.format(c='job_start_date')} AS job_start_date, "
            f"{_DATE.format(c='loan_date')} AS loan_date FROM {_DISTINCT_LOANS}")


def age_and_tenure_sql() -> str:
    return f"""
SELECT d.loan_id, d.age AS age_default, d.years_on_the_job AS years_default,
       c.age AS age_clamped, c.years_on_the_job AS years_clamped
FROM ({_features(source=_DISTINCT_LOANS)}) d
JOIN ({_features('clamped_loan_features', _DISTINCT_LOANS)}) c USING (loan_id)"""


def encode_car_flag_sql() -> str:
    return ("SELECT loan_id, flag_own_car AS raw_flag, "
            "CAST(CASE WHEN flag_own_car = 'N' THEN 0 ELSE 1 END AS INTEGER) AS flag_own_car "
            f"FROM {_DISTINCT_LOANS}")


def training_input_sql() -> str:
    return f"""
SELECT loan_id, id,
       coalesce(CAST(age AS DOUBLE), 0) AS age,
       coalesce(CAST(years_on_the_job AS DOUBLE), 0) AS years_on_the_job,
       coalesce(CAST(nb_previous_loans AS DOUBLE), 0) AS nb_previous_loans,
       coalesce(avg_amount_loans_previous, 0) AS avg_amount_loans_previous,
       CAST(flag_own_car AS DOUBLE) AS flag_own_car,
       CAST(coalesce(status, 0) AS INTEGER) AS status
FROM ({_features()})"""


def borrower_feature_rows_sql(user_id: int = 4200000017) -> str:
    return (f"SELECT loan_id, age, years_on_the_job, nb_previous_loans, "
            f"avg_amount_loans_previous, flag_own_car FROM ({training_input_sql()}) "
            f"WHERE id = {int(user_id)}")


def export_features_csv_sql() -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY id ASC NULLS LAST, loan_day ASC NULLS LAST,
                               loan_id ASC NULLS LAST, nb_previous_loans ASC NULLS LAST)
            AS BIGINT) AS line,
       id, age, years_on_the_job, nb_previous_loans, avg_amount_loans_previous,
       flag_own_car, status
FROM ({statement('default_loan_features')})"""


def profile_differences_sql() -> str:
    cols = ["age", "years_on_the_job", "nb_previous_loans", "avg_amount_loans_previous",
            "flag_own_car"]
    unions = " UNION ALL ".join(
        f"SELECT d.loan_id, '{c}' AS feature, CAST(d.{c} AS DOUBLE) AS default_value, "
        f"CAST(c.{c} AS DOUBLE) AS clamped_value FROM d JOIN c USING (loan_id)" for c in cols)
    return f"""
WITH d AS ({_features(source=_DISTINCT_LOANS)}),
     c AS ({_features('clamped_loan_features', _DISTINCT_LOANS)}),
     u AS ({unions})
SELECT * FROM u
WHERE (default_value IS NULL) <> (clamped_value IS NULL)
   OR abs(default_value - clamped_value) > 1e-9 * greatest(abs(default_value), abs(clamped_value))"""


def loan_history_quality_sql() -> str:
    bd, js, ld = (_DATE.format(c=c) for c in ("birthday", "job_start_date", "loan_date"))
    return f"""
WITH t AS (
  SELECT count(*) AS rows_,
         count(*) - count(DISTINCT loan_id) AS repeated_rows,
         count(*) FILTER (WHERE id IS NULL) AS null_id,
         count(*) FILTER (WHERE ({ld}) IS NULL) AS missing_loan_date,
         count(*) FILTER (WHERE birthday IS NOT NULL AND ({bd}) IS NULL) AS bad_birthday,
         count(*) FILTER (WHERE ({bd}) > DATE '2022-01-01') AS future_birthday,
         count(*) FILTER (WHERE ({js}) > DATE '2022-01-01') AS future_job_start,
         count(*) FILTER (WHERE loan_amount IS NULL OR isnan(loan_amount)) AS missing_amount,
         count(*) FILTER (WHERE flag_own_car IS NULL OR flag_own_car NOT IN ('Y', 'N'))
           AS odd_car_flag,
         count(*) FILTER (WHERE status IS NULL) AS null_status
  FROM loan_history)
SELECT check_name, CAST(n AS BIGINT) AS n FROM (
  SELECT 'rows' AS check_name, rows_ AS n FROM t UNION ALL
  SELECT 'repeated_rows', repeated_rows FROM t UNION ALL
  SELECT 'null_id', null_id FROM t UNION ALL
  SELECT 'missing_loan_date', missing_loan_date FROM t UNION ALL
  SELECT 'bad_birthday', bad_birthday FROM t UNION ALL
  SELECT 'future_birthday', future_birthday FROM t UNION ALL
  SELECT 'future_job_start', future_job_start FROM t UNION ALL
  SELECT 'missing_amount', missing_amount FROM t UNION ALL
  SELECT 'odd_car_flag', odd_car_flag FROM t UNION ALL
  SELECT 'null_status', null_status FROM t)"""


def class_counts_sql() -> str:
    return """
SELECT CAST(coalesce(status, 0) AS INTEGER) AS status, count(*) AS n,
       CAST(max(count(*)) OVER () - count(*) AS BIGINT) AS deficit
FROM feature_rows GROUP BY 1"""


def baseline_metrics_sql() -> str:
    return """
WITH c AS (
  SELECT count(*) FILTER (WHERE coalesce(status, 0) = 0) AS tn,
         CAST(0 AS BIGINT) AS fp,
         count(*) FILTER (WHERE coalesce(status, 0) = 1) AS fn,
         CAST(0 AS BIGINT) AS tp, count(*) AS n
  FROM feature_rows)
SELECT CAST(tn + tp AS DOUBLE) / n AS accuracy, 0.0 AS precision, 0.0 AS recall,
       tn, fp, fn, tp FROM c"""


def baseline_confusion_matrix_sql() -> str:
    return """
WITH grid AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(label, prediction)),
     c AS (SELECT CAST(coalesce(status, 0) AS INTEGER) AS label, 0 AS prediction,
                  count(*) AS n FROM feature_rows GROUP BY 1)
SELECT CAST(g.label AS INTEGER) AS label, CAST(g.prediction AS INTEGER) AS prediction,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid g LEFT JOIN c USING (label, prediction)"""
