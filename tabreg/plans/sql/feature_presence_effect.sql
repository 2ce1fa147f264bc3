WITH u AS (SELECT DISTINCT ON (experiment, source, trial_id) * FROM trial_ledger),
     r AS (SELECT experiment, features, cv_mae FROM u WHERE cv_mae IS NOT NULL),
     f AS (SELECT DISTINCT experiment, CAST(i AS INTEGER) AS feature FROM r, range(0, 130) t(i)),
     g AS (SELECT f.experiment, f.feature,
                  count(*) FILTER (WHERE list_contains(r.features, f.feature)) AS n_with,
                  count(*) FILTER (WHERE NOT list_contains(r.features, f.feature)) AS n_without,
                  avg(r.cv_mae) FILTER (WHERE list_contains(r.features, f.feature)) AS mean_with,
                  avg(r.cv_mae) FILTER (WHERE NOT list_contains(r.features, f.feature)) AS mean_without
           FROM f JOIN r USING (experiment) GROUP BY ALL)
SELECT experiment, feature, n_with, n_without, mean_with, mean_without, mean_with - mean_without AS effect FROM g
