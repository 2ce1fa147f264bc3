WITH names AS (
  SELECT 0 AS position, 'id' AS column_name
  UNION ALL SELECT i, 'cat' || i FROM range(1, 117) r(i)
  UNION ALL SELECT 116 + k, 'cont' || k FROM range(1, 15) r(k)
  UNION ALL SELECT 131, 'loss')
SELECT CAST(position AS INTEGER) AS position, column_name,
       CASE WHEN position = 0 THEN 'id' WHEN position = 131 THEN 'label'
            WHEN column_name LIKE 'cont%' THEN 'continuous' ELSE 'categorical' END AS role,
       CAST(CASE WHEN position BETWEEN 1 AND 130 THEN position - 1 END AS INTEGER) AS feature_id,
       CAST(CASE WHEN position BETWEEN 1 AND 116 THEN position - 1
                 WHEN position BETWEEN 117 AND 130 THEN position - 117 END AS INTEGER) AS group_index
FROM names
