-- Per-loan features of the loan history under the default profile,
-- valued at 2022-01-01, written as a direct window query; loan_day is the
-- parsed loan date, kept for queries built on top of this one.
WITH parsed AS (
  SELECT loan_id, id, flag_own_car, status,
         CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS amount,
         CASE WHEN regexp_full_match(trim(birthday), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(trim(birthday), '%Y-%m-%d')::DATE END AS bd0,
         CASE WHEN regexp_full_match(trim(job_start_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(trim(job_start_date), '%Y-%m-%d')::DATE END AS js0,
         CASE WHEN regexp_full_match(trim(loan_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(trim(loan_date), '%Y-%m-%d')::DATE END AS ld0
  FROM loan_history
), ranged AS (
  SELECT *,
         CASE WHEN bd0 BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN bd0 END AS bd,
         CASE WHEN js0 BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN js0 END AS js,
         CASE WHEN ld0 BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN ld0 END AS ld
  FROM parsed
)
SELECT loan_id, id,
       CAST(floor(date_diff('day', bd, DATE '2022-01-01') / 365.0) AS BIGINT) AS age,
       CAST(floor(date_diff('day', js, DATE '2022-01-01') / 365.0) AS BIGINT) AS years_on_the_job,
       CASE WHEN id IS NOT NULL AND ld IS NOT NULL THEN
         CAST(row_number() OVER (PARTITION BY id ORDER BY ld ASC NULLS LAST, loan_id) - 1 AS BIGINT)
       END AS nb_previous_loans,
       CASE WHEN id IS NOT NULL THEN
         avg(amount) OVER (PARTITION BY id ORDER BY ld ASC NULLS LAST, loan_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       END AS avg_amount_loans_previous,
       CAST(CASE WHEN flag_own_car = 'N' THEN 0 ELSE 1 END AS INTEGER) AS flag_own_car,
       status,
       ld AS loan_day
FROM ranged
