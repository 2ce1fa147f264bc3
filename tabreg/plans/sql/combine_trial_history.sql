WITH u AS (SELECT DISTINCT ON (experiment, source, trial_id) * FROM trial_ledger
           WHERE experiment = 'rf_d14_t4_keep117'),
     m AS (SELECT source, trial_id,
                  CAST([CASE WHEN list_contains(features, i) THEN 1 ELSE 0 END FOR i IN range(0, 130)] AS INTEGER[]) AS mask,
                  cv_mae
           FROM u WHERE cv_mae IS NOT NULL)
SELECT source, trial_id, mask, CAST(list_sum(mask) AS INTEGER) AS n_features, cv_mae FROM m
