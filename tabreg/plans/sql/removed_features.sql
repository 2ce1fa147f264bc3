SELECT experiment, source, trial_id,
       CAST([i FOR i IN range(0, 130) IF NOT list_contains(features, i)] AS INTEGER[]) AS removed
FROM (SELECT DISTINCT ON (experiment, source, trial_id) * FROM trial_ledger)
