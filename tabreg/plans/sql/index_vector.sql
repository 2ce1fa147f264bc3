WITH c AS (SELECT COALESCE(COLUMNS('^cat[0-9]+$'), '') FROM claim_train),
     v AS (SELECT DISTINCT feature, value FROM (UNPIVOT c ON COLUMNS('^cat[0-9]+$') INTO NAME feature VALUE value)),
     vocab AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS code FROM v),
     arity AS (SELECT CAST(substr(feature, 4) AS INTEGER) - 1 AS slot, count(*) AS m FROM vocab GROUP BY ALL)
SELECT CAST(a.slot AS INTEGER) AS slot, CAST(i AS DOUBLE) AS value, CAST(i AS INTEGER) AS code
FROM arity a, range(0, 400) t(i) WHERE a.m <= 20 AND i < a.m
