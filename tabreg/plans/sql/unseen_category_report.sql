WITH t AS (SELECT COALESCE(COLUMNS('^cat[0-9]+$'), '') FROM claim_train),
     s AS (SELECT DISTINCT id, COALESCE(COLUMNS('^cat[0-9]+$'), '') FROM claim_score),
     lt AS (SELECT DISTINCT feature, value FROM (UNPIVOT t ON COLUMNS('^cat[0-9]+$') INTO NAME feature VALUE value)),
     ls AS (UNPIVOT s ON COLUMNS('^cat[0-9]+$') INTO NAME feature VALUE value),
     fb AS (SELECT feature, min(value) AS fallback FROM lt GROUP BY feature),
     cnt AS (SELECT feature, value, count(*) AS n FROM ls GROUP BY ALL)
SELECT c.feature, c.value, c.n, fb.fallback
FROM cnt c ANTI JOIN lt USING (feature, value) LEFT JOIN fb USING (feature)
