WITH f AS (SELECT file_name, CAST(loaded_at AS DATE) AS loaded,
                  regexp_extract(file_name, '^[^_]*_([0-9]{8})_', 1) AS digits
           FROM claim_lines),
d AS (SELECT *, CAST(try_strptime(nullif(digits, ''), '%Y%m%d') AS DATE) AS file_date FROM f)
SELECT file_name, file_date, count(*) AS lines,
       CAST(min(date_diff('day', file_date, loaded)) AS INTEGER) AS min_delay,
       CAST(max(date_diff('day', file_date, loaded)) AS INTEGER) AS max_delay
FROM d GROUP BY file_name, file_date
