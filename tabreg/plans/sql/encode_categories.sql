WITH c AS (SELECT COALESCE(COLUMNS('^cat[0-9]+$'), '') FROM claim_train),
     v AS (SELECT DISTINCT feature, value FROM (UNPIVOT c ON COLUMNS('^cat[0-9]+$') INTO NAME feature VALUE value)),
     vocab AS (SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS code FROM v),
     s AS (SELECT DISTINCT id, COALESCE(COLUMNS('^cat[0-9]+$'), '') FROM claim_score),
     ls AS (UNPIVOT s ON COLUMNS('^cat[0-9]+$') INTO NAME feature VALUE value)
SELECT ls.id, list(COALESCE(vocab.code, 0) ORDER BY CAST(substr(ls.feature, 4) AS INTEGER)) AS cat_codes
FROM ls LEFT JOIN vocab USING (feature, value)
GROUP BY ls.id
