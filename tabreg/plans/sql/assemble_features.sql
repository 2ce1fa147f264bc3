WITH c AS (SELECT COALESCE(COLUMNS('^cat[0-9]+$'), '') FROM claim_train),
     v AS (SELECT DISTINCT feature, value FROM (UNPIVOT c ON COLUMNS('^cat[0-9]+$') INTO NAME feature VALUE value)),
     vocab AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS code FROM v),
     d AS (SELECT DISTINCT * FROM claim_train),
     ld AS (SELECT id, CAST(substr(feature, 4) AS INTEGER) AS j, feature, value
            FROM (UNPIVOT (SELECT id, COALESCE(COLUMNS('^cat[0-9]+$'), '') FROM d) ON COLUMNS('^cat[0-9]+$') INTO NAME feature VALUE value)),
     codes AS (SELECT id, list(CAST(COALESCE(code, 0) AS DOUBLE) ORDER BY j) AS codes
               FROM ld LEFT JOIN vocab USING (feature, value) GROUP BY id)
SELECT d.id, d.loss AS label,
       list_concat(codes.codes, [COALESCE(x, 'NaN'::DOUBLE) FOR x IN CAST(list_value(*COLUMNS('^cont[0-9]+$')) AS DOUBLE[])]) AS features
FROM d JOIN codes USING (id)
