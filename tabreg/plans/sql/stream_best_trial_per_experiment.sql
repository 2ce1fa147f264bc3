WITH u AS (SELECT DISTINCT ON (experiment, source, trial_id) * FROM trial_ledger),
     c AS (SELECT experiment, count(*) AS n_trials, count(*) FILTER (WHERE cv_mae IS NULL) AS n_failed
           FROM u GROUP BY experiment),
     b AS (SELECT experiment, cv_mae, source, trial_id, list_sort(features) AS features,
                  row_number() OVER (PARTITION BY experiment ORDER BY cv_mae, logged_at, source, trial_id) AS r
           FROM u WHERE cv_mae IS NOT NULL)
SELECT c.experiment, c.n_trials, c.n_failed, b.cv_mae AS best_cv_mae, b.source AS best_source,
       b.trial_id AS best_trial_id, b.features AS best_features
FROM c LEFT JOIN b ON b.experiment = c.experiment AND b.r = 1
