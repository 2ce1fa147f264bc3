WITH u AS (SELECT DISTINCT ON (experiment, source, trial_id) * FROM trial_ledger)
SELECT experiment, count(*) AS n, var_pop(cv_mae) AS var_cv, min(cv_mae) AS min_cv
FROM u WHERE cv_mae IS NOT NULL GROUP BY experiment
