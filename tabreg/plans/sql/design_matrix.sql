WITH d AS (SELECT DISTINCT * FROM claim_train),
     c AS (SELECT id, COALESCE(COLUMNS('^cat[0-9]+$'), '') FROM d),
     long AS (SELECT id, CAST(substr(feature, 4) AS INTEGER) AS j, feature, value
              FROM (UNPIVOT c ON COLUMNS('^cat[0-9]+$') INTO NAME feature VALUE value)),
     v AS (SELECT feature, value, count(*) AS n FROM long GROUP BY feature, value),
     vocab AS (SELECT feature, value,
                      row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) - 1 AS code FROM v),
     arity AS (SELECT CAST(substr(feature, 4) AS INTEGER) AS j, count(*) AS m FROM vocab GROUP BY ALL),
     offs AS (SELECT j, 14 + sum(m) OVER (ORDER BY j) - m AS off, 14 + sum(m) OVER () AS width FROM arity),
     hot AS (SELECT long.id, list(CAST(offs.off + vocab.code AS INTEGER) ORDER BY long.j) AS hot,
                    CAST(any_value(offs.width) AS INTEGER) AS width
             FROM long JOIN vocab USING (feature, value) JOIN offs USING (j) GROUP BY long.id)
SELECT d.id, d.loss AS label,
       [COALESCE(x, 'NaN'::DOUBLE) FOR x IN CAST(list_value(*COLUMNS('^cont[0-9]+$')) AS DOUBLE[])] AS cont,
       hot.hot, hot.width
FROM d JOIN hot USING (id)
