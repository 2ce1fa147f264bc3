WITH c AS (SELECT COALESCE(COLUMNS('^cat[0-9]+$'), '') FROM claim_train),
     long AS (UNPIVOT c ON COLUMNS('^cat[0-9]+$') INTO NAME feature VALUE value)
SELECT DISTINCT feature, value FROM long
