SELECT DISTINCT id FROM claim_train
WHERE CAST(concat('0x', substr(md5(concat('7:', id)), 1, 8)) AS BIGINT) < 5 / 100 * 4294967296
