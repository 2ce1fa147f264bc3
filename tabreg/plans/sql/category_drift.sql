WITH t AS (SELECT DISTINCT id, COALESCE(COLUMNS('^cat[0-9]+$'), '') FROM claim_train),
     s AS (SELECT DISTINCT id, COALESCE(COLUMNS('^cat[0-9]+$'), '') FROM claim_score),
     ct AS (SELECT feature, value, count(*) AS n_train
            FROM (UNPIVOT t ON COLUMNS('^cat[0-9]+$') INTO NAME feature VALUE value) GROUP BY ALL),
     cs AS (SELECT feature, value, count(*) AS n_score
            FROM (UNPIVOT s ON COLUMNS('^cat[0-9]+$') INTO NAME feature VALUE value) GROUP BY ALL),
     j AS (SELECT * FROM ct FULL OUTER JOIN cs USING (feature, value)),
     sh AS (SELECT feature, n_train, n_score,
                   COALESCE(n_train / sum(n_train) OVER (PARTITION BY feature), 0) AS s_t,
                   COALESCE(n_score / sum(n_score) OVER (PARTITION BY feature), 0) AS s_s
            FROM j)
SELECT feature, count(n_train) AS values_train, count(n_score) AS values_score,
       count(CASE WHEN n_train IS NULL AND n_score IS NOT NULL THEN 1 END) AS unseen,
       sum(abs(s_t - s_s)) / 2 AS distance
FROM sh GROUP BY feature
