SELECT experiment, source, trial_id,
       CAST([CASE WHEN list_contains(features, i) THEN 1 ELSE 0 END FOR i IN range(0, 130)] AS INTEGER[]) AS mask
FROM (SELECT DISTINCT ON (experiment, source, trial_id) * FROM trial_ledger)
