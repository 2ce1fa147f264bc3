WITH r AS (
  SELECT DISTINCT id, loss,
         CAST(CAST(concat('0x', substr(md5(concat('3:', id)), 1, 8)) AS BIGINT) % 3 AS INTEGER) AS fold
  FROM claim_train WHERE loss IS NOT NULL),
folds AS (SELECT DISTINCT fold FROM r),
pred AS (SELECT f.fold, CAST(median(r.loss) AS DOUBLE) AS prediction
         FROM folds f JOIN r ON r.fold <> f.fold GROUP BY f.fold),
per AS (SELECT r.fold, count(*) AS n, any_value(p.prediction) AS prediction,
               avg(abs(r.loss - p.prediction)) AS mae
        FROM r JOIN pred p USING (fold) GROUP BY r.fold)
SELECT fold, n, prediction, mae, avg(mae) OVER () AS cv_mae FROM per
