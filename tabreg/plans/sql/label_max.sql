SELECT CAST(max(loss) AS DOUBLE) AS max_loss, count(DISTINCT id) AS n_labelled
FROM claim_train WHERE loss IS NOT NULL
