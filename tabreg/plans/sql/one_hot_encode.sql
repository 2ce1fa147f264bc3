WITH c AS (SELECT DISTINCT id, COALESCE(COLUMNS('^cat[0-9]+$'), '') FROM claim_train),
     v AS (SELECT feature, value, count(*) AS n
           FROM (UNPIVOT c ON COLUMNS('^cat[0-9]+$') INTO NAME feature VALUE value) GROUP BY ALL),
     vocab AS (SELECT feature, value,
                      row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) - 1 AS code FROM v),
     arity AS (SELECT CAST(substr(feature, 4) AS INTEGER) AS j, count(*) AS m FROM vocab GROUP BY ALL),
     offs AS (SELECT j, sum(m) OVER (ORDER BY j) - m AS off, sum(m) OVER () AS width FROM arity),
     s AS (SELECT DISTINCT id, COALESCE(COLUMNS('^cat[0-9]+$'), '') FROM claim_score),
     ls AS (SELECT id, CAST(substr(feature, 4) AS INTEGER) AS j, feature, value
            FROM (UNPIVOT s ON COLUMNS('^cat[0-9]+$') INTO NAME feature VALUE value))
SELECT ls.id, list(CAST(offs.off + COALESCE(vocab.code, 0) AS INTEGER) ORDER BY ls.j) AS hot,
       CAST(any_value(offs.width) AS INTEGER) AS width
FROM ls LEFT JOIN vocab USING (feature, value) JOIN offs USING (j)
GROUP BY ls.id
