WITH t AS (SELECT DISTINCT * FROM claim_train),
s AS (SELECT DISTINCT * FROM claim_score),
tl AS (SELECT id, list_value(*COLUMNS('^cat[0-9]+$')) AS cats,
              CAST(list_value(*COLUMNS('^cont[0-9]+$')) AS DOUBLE[]) AS conts, loss FROM t),
sl AS (SELECT id, list_value(*COLUMNS('^cat[0-9]+$')) AS cats,
              CAST(list_value(*COLUMNS('^cont[0-9]+$')) AS DOUBLE[]) AS conts FROM s),
tf AS (
  SELECT id,
    max(CASE WHEN list_count(cats) < len(cats) THEN 1 ELSE 0 END) AS null_category,
    max(CASE WHEN list_count(conts) < len(conts) THEN 1 ELSE 0 END) AS null_continuous,
    max(CASE WHEN len([x FOR x IN conts IF x < 0 OR x > 1]) > 0 THEN 1 ELSE 0 END) AS out_of_range,
    max(CASE WHEN loss IS NULL THEN 1 ELSE 0 END) AS null_loss,
    max(CASE WHEN loss <= 0 THEN 1 ELSE 0 END) AS nonpositive_loss
  FROM tl GROUP BY id),
sf AS (
  SELECT id,
    max(CASE WHEN list_count(cats) < len(cats) THEN 1 ELSE 0 END) AS null_category,
    max(CASE WHEN list_count(conts) < len(conts) THEN 1 ELSE 0 END) AS null_continuous,
    max(CASE WHEN len([x FOR x IN conts IF x < 0 OR x > 1]) > 0 THEN 1 ELSE 0 END) AS out_of_range
  FROM sl GROUP BY id),
rep_t AS (SELECT id FROM claim_train GROUP BY id HAVING count(*) > 1),
rep_s AS (SELECT id FROM claim_score GROUP BY id HAVING count(*) > 1),
con_t AS (SELECT id FROM t GROUP BY id HAVING count(*) > 1),
con_s AS (SELECT id FROM s GROUP BY id HAVING count(*) > 1)
SELECT 'claim_train' AS table_name, 'repeated_id' AS rule, (SELECT count(*) FROM rep_t) AS violations
UNION ALL SELECT 'claim_train', 'conflicting_id', (SELECT count(*) FROM con_t)
UNION ALL SELECT 'claim_train', 'null_category', (SELECT CAST(sum(null_category) AS BIGINT) FROM tf)
UNION ALL SELECT 'claim_train', 'null_continuous', (SELECT CAST(sum(null_continuous) AS BIGINT) FROM tf)
UNION ALL SELECT 'claim_train', 'continuous_out_of_range', (SELECT CAST(sum(out_of_range) AS BIGINT) FROM tf)
UNION ALL SELECT 'claim_train', 'null_loss', (SELECT CAST(sum(null_loss) AS BIGINT) FROM tf)
UNION ALL SELECT 'claim_train', 'nonpositive_loss', (SELECT CAST(sum(nonpositive_loss) AS BIGINT) FROM tf)
UNION ALL SELECT 'claim_score', 'repeated_id', (SELECT count(*) FROM rep_s)
UNION ALL SELECT 'claim_score', 'conflicting_id', (SELECT count(*) FROM con_s)
UNION ALL SELECT 'claim_score', 'null_category', (SELECT CAST(sum(null_category) AS BIGINT) FROM sf)
UNION ALL SELECT 'claim_score', 'null_continuous', (SELECT CAST(sum(null_continuous) AS BIGINT) FROM sf)
UNION ALL SELECT 'claim_score', 'continuous_out_of_range', (SELECT CAST(sum(out_of_range) AS BIGINT) FROM sf)
