SELECT id, [CAST(trunc(x * 10) AS INTEGER) FOR x IN CAST(list_value(*COLUMNS('^cont[0-9]+$')) AS DOUBLE[])] AS buckets
FROM (SELECT DISTINCT * FROM claim_train)
