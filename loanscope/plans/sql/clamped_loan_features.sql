-- Per-loan features of the loan history under the clamped profile,
-- valued at 2022-01-01, written as a direct window query.
WITH parsed AS (
  SELECT loan_id, id, flag_own_car, status,
         CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS amount,
         CASE WHEN regexp_full_match(trim(birthday), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(trim(birthday), '%Y-%m-%d')::DATE END AS bd,
         CASE WHEN regexp_full_match(trim(job_start_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(trim(job_start_date), '%Y-%m-%d')::DATE END AS js,
         CASE WHEN regexp_full_match(trim(loan_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(trim(loan_date), '%Y-%m-%d')::DATE END AS ld
  FROM loan_history
), years AS (
  SELECT *,
         CAST(floor(date_diff('day', bd, DATE '2022-01-01') / 365.0) AS BIGINT) AS a,
         CAST(floor(date_diff('day', js, DATE '2022-01-01') / 365.0) AS BIGINT) AS y
  FROM parsed
)
SELECT loan_id, id,
       CASE WHEN a >= 0 THEN a END AS age,
       CASE WHEN y >= 0 THEN y END AS years_on_the_job,
       CAST(row_number() OVER (PARTITION BY id ORDER BY ld ASC NULLS FIRST, loan_id) - 1 AS BIGINT)
         AS nb_previous_loans,
       avg(amount) OVER (PARTITION BY id ORDER BY ld ASC NULLS FIRST, loan_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS avg_amount_loans_previous,
       CAST(CASE WHEN flag_own_car = 'N' THEN 0 ELSE 1 END AS INTEGER) AS flag_own_car,
       status
FROM years
