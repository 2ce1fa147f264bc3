WITH trials AS (SELECT CAST(t AS INTEGER) AS trial FROM range(0, 10) r(t)),
     pool AS (SELECT CAST(i AS INTEGER) AS i FROM range(0, 130) r(i) WHERE i NOT IN (1, 2, 3, 4, 5, 6, 7, 95)),
     h AS (SELECT trial, i, row_number() OVER (PARTITION BY trial ORDER BY
                  CAST(concat('0x', substr(md5(concat('72:', trial, ':', i)), 1, 8)) AS BIGINT), i) AS r
           FROM trials, pool)
SELECT trial, list(i ORDER BY i) FILTER (WHERE r > 5) AS features,
       list(i ORDER BY i) FILTER (WHERE r <= 5) AS removed
FROM h GROUP BY trial
