WITH r AS (SELECT DISTINCT id, loss FROM claim_train WHERE loss IS NOT NULL),
     m AS (SELECT CAST(median(loss) AS DOUBLE) AS med FROM r)
SELECT count(*) AS n, any_value(med) AS median_loss, avg(abs(loss - med)) AS mae
FROM r, m
