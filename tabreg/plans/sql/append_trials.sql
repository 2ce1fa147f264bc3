SELECT experiment, source, trial_id, strategy, list_sort(features) AS features, cv_mae, train_mae, logged_at
FROM (SELECT DISTINCT ON (experiment, source, trial_id) * FROM trial_ledger)
