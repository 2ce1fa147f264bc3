SELECT experiment, source, trial_id,
       list_sort(list_distinct([x FOR x IN features IF x < 116])) AS cat_ids,
       list_sort(list_distinct([x - 116 FOR x IN features IF x >= 116])) AS cont_ids
FROM (SELECT DISTINCT ON (experiment, source, trial_id) * FROM trial_ledger)
