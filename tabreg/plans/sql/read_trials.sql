SELECT source, trial_id, list_sort(list_distinct(features)) AS features, cv_mae, train_mae, logged_at
FROM (SELECT DISTINCT ON (experiment, source, trial_id) * FROM trial_ledger)
WHERE experiment = 'rf_d14_t4_keep117'
