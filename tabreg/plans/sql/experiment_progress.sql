WITH u AS (SELECT DISTINCT ON (experiment, source, trial_id) * FROM trial_ledger),
     d AS (SELECT experiment, CAST(timezone('UTC', logged_at) AS DATE) AS day, count(*) AS trials,
                  count(*) FILTER (WHERE cv_mae IS NULL) AS failed, min(cv_mae) AS day_best
           FROM u GROUP BY ALL)
SELECT experiment, day, trials, failed, day_best,
       min(day_best) OVER (PARTITION BY experiment ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far
FROM d
