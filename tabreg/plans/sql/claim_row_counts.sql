SELECT 'claim_train' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       count(*) - count(DISTINCT id) AS repeats,
       count(DISTINCT CASE WHEN loss IS NULL THEN id END) AS null_loss
FROM claim_train
UNION ALL
SELECT 'claim_score', count(*), count(DISTINCT id), count(*) - count(DISTINCT id), 0
FROM claim_score
