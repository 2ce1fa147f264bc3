SELECT id, list_value(*COLUMNS('^cat[0-9]+$')) AS cats,
       CAST(list_value(*COLUMNS('^cont[0-9]+$')) AS DOUBLE[]) AS conts, loss
FROM (SELECT DISTINCT * FROM claim_train)
ORDER BY id LIMIT 5
