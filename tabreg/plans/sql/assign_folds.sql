SELECT DISTINCT id, CAST(CAST(concat('0x', substr(md5(concat('3:', id)), 1, 8)) AS BIGINT) % 3 AS INTEGER) AS fold
FROM claim_train
