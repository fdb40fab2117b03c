-- Each borrower's current vector: the zero-filled default features of the
-- loan with the largest filled previous-loan count, ties to the loan first
-- in history order. Expects the default feature query as view "features"
-- carrying the parsed loan date as "loan_day".
SELECT id, loan_id,
       coalesce(CAST(age AS DOUBLE), 0) AS age,
       coalesce(CAST(years_on_the_job AS DOUBLE), 0) AS years_on_the_job,
       coalesce(CAST(nb_previous_loans AS DOUBLE), 0) AS nb_previous_loans,
       coalesce(avg_amount_loans_previous, 0) AS avg_amount_loans_previous,
       CAST(flag_own_car AS DOUBLE) AS flag_own_car
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY id
           ORDER BY coalesce(nb_previous_loans, 0) DESC, loan_day ASC NULLS LAST, loan_id) AS pick
  FROM features WHERE id IS NOT NULL
) WHERE pick = 1
