WITH h AS (SELECT 'id;' || string_agg('cat' || i, ';' ORDER BY i) || ';' ||
                  (SELECT string_agg('cont' || k, ';' ORDER BY k) FROM range(1, 15) r(k)) || ';loss' AS header
           FROM range(1, 117) r(i)),
     t AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM claim_lines)
SELECT file_name, line_no, line FROM t, h WHERE t.line <> h.header
