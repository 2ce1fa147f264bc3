WITH d AS (SELECT DISTINCT id FROM claim_train),
     r AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS k, count(*) OVER () AS n FROM d)
SELECT id, CASE WHEN k >= floor(0.9 * n) THEN 'holdout' ELSE 'fit' END AS part FROM r
