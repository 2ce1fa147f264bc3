WITH h AS (SELECT 'id;' || string_agg('cat' || i, ';' ORDER BY i) || ';' ||
                  (SELECT string_agg('cont' || k, ';' ORDER BY k) FROM range(1, 15) r(k)) || ';loss' AS header
           FROM range(1, 117) r(i)),
t AS (SELECT file_name, line_no, loaded_at, regexp_replace(line, '\r$', '') AS text FROM claim_lines),
f AS (SELECT t.*, string_split(text, ';') AS fields, text = h.header AS is_header FROM t, h),
s AS (SELECT *,
        CASE WHEN len(fields) <> 132 THEN 'field_count'
             WHEN NOT regexp_full_match(fields[1], '[+-]?[0-9]+') OR TRY_CAST(fields[1] AS BIGINT) IS NULL THEN 'bad_id'
             WHEN len([x FOR x IN fields[118:132] IF NOT (x = '' OR regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))]) > 0 THEN 'bad_number'
        END AS reason
      FROM f),
st AS (SELECT *, CASE WHEN is_header THEN 'header' WHEN text = '' THEN 'empty'
                      WHEN reason IS NOT NULL THEN 'invalid' ELSE 'valid' END AS status FROM s)
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE status = 'header') AS headers,
       count(*) FILTER (WHERE status = 'empty') AS empty,
       count(*) FILTER (WHERE status = 'invalid') AS invalid,
       count(*) FILTER (WHERE status = 'valid') AS valid,
       count(DISTINCT CASE WHEN status = 'valid' THEN CAST(fields[1] AS BIGINT) END) AS distinct_ids
FROM st GROUP BY file_name
