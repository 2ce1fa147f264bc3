WITH c AS (SELECT COALESCE(COLUMNS('^cat[0-9]+$'), '') FROM claim_train),
     v AS (SELECT DISTINCT feature, value FROM (UNPIVOT c ON COLUMNS('^cat[0-9]+$') INTO NAME feature VALUE value))
SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS code
FROM v
