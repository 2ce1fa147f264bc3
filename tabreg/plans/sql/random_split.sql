SELECT DISTINCT id,
       CASE WHEN CAST(concat('0x', substr(md5(concat('1:', id)), 1, 8)) AS BIGINT) < 0.7 * 4294967296
            THEN 'train' ELSE 'test' END AS split
FROM claim_train
