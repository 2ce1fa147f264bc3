SELECT DISTINCT id, CAST(1000 AS DOUBLE) + CAST(id % 1000 AS DOUBLE) / 4 AS loss FROM claim_score
