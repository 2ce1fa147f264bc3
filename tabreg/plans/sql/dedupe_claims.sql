WITH d AS (SELECT DISTINCT * FROM claim_train),
     ok AS (SELECT id FROM d GROUP BY id HAVING count(*) = 1)
SELECT id, list_value(*COLUMNS('^cat[0-9]+$')) AS cats,
       CAST(list_value(*COLUMNS('^cont[0-9]+$')) AS DOUBLE[]) AS conts, loss
FROM d SEMI JOIN ok USING (id)
