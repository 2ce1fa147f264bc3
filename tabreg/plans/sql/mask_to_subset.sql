SELECT experiment, source, trial_id, list_sort(list_distinct(features)) AS features
FROM (SELECT DISTINCT ON (experiment, source, trial_id) * FROM trial_ledger)
