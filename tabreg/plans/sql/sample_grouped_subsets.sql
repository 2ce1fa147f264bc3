WITH trials AS (SELECT CAST(t AS INTEGER) AS trial FROM range(0, 10) r(t)),
     cp AS (SELECT CAST(i AS INTEGER) AS i FROM range(0, 116) r(i) WHERE i NOT IN (1, 2, 3, 4, 5, 6, 7, 95)),
     kp AS (SELECT CAST(j AS INTEGER) AS j FROM range(0, 14) r(j)),
     c AS (SELECT trial, i, row_number() OVER (PARTITION BY trial ORDER BY
                  CAST(concat('0x', substr(md5(concat('72:', trial, ':c:', i)), 1, 8)) AS BIGINT), i) AS r
           FROM trials, cp),
     k AS (SELECT trial, j, row_number() OVER (PARTITION BY trial ORDER BY
                  CAST(concat('0x', substr(md5(concat('72:', trial, ':k:', j)), 1, 8)) AS BIGINT), j) AS r
           FROM trials, kp)
SELECT trial, (SELECT list(i ORDER BY i) FROM c WHERE c.trial = t.trial AND r <= 60) AS cat_ids,
              (SELECT list(j ORDER BY j) FROM k WHERE k.trial = t.trial AND r <= 8) AS cont_ids
FROM trials t
