WITH s AS (SELECT experiment, list_sort(list_distinct(features)) AS features FROM trial_ledger)
SELECT DISTINCT features FROM s WHERE experiment <> 'rf_d14_t4_keep117'
EXCEPT
SELECT features FROM s WHERE experiment = 'rf_d14_t4_keep117'
