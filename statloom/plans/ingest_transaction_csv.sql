-- One row per CSV line: typed fields for good lines, bad = true and NULL fields otherwise.
WITH good AS (SELECT line_no, CAST(f[1] AS BIGINT) AS seq, CAST(f[2] AS DATE) AS day, trim(f[3], ' ') AS user_id, CAST(f[4] AS DOUBLE) AS amount
  FROM (SELECT line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM txn_lines)
  WHERE len(f) = 4
    AND regexp_full_match(f[1], '[+-]?[0-9]+')
    AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f[2] AS DATE) IS NOT NULL
    AND length(trim(f[3], ' ')) > 0
    AND regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
SELECT l.line_no, g.seq, g.day, g.user_id, g.amount, g.line_no IS NULL AS bad
FROM txn_lines l LEFT JOIN good g USING (line_no)
