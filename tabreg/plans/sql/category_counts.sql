WITH t AS (SELECT DISTINCT id, COALESCE(COLUMNS('^cat[0-9]+$'), '') FROM claim_train),
     s AS (SELECT DISTINCT id, COALESCE(COLUMNS('^cat[0-9]+$'), '') FROM claim_score),
     lt AS (UNPIVOT t ON COLUMNS('^cat[0-9]+$') INTO NAME feature VALUE value),
     ls AS (UNPIVOT s ON COLUMNS('^cat[0-9]+$') INTO NAME feature VALUE value)
SELECT 'claim_train' AS table_name, feature, value, count(*) AS n FROM lt GROUP BY ALL
UNION ALL
SELECT 'claim_score', feature, value, count(*) FROM ls GROUP BY ALL
