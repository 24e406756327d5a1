SELECT outcome, count(*) AS row_count FROM screened_days GROUP BY outcome
