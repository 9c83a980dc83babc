-- One row per JSON review line: typed fields (NULL when missing or of another type), malformed flag.
WITH l AS (SELECT line_id, trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS body FROM review_lines),
j AS (SELECT line_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END AS doc FROM l)
SELECT line_id,
  CASE WHEN json_type(doc, '$.reviewerID') = 'VARCHAR' THEN doc ->> '$.reviewerID' END AS reviewer_id,
  CASE WHEN json_type(doc, '$.asin') = 'VARCHAR' THEN doc ->> '$.asin' END AS asin,
  CASE WHEN json_type(doc, '$.overall') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(doc ->> '$.overall' AS DOUBLE) END AS overall,
  CASE WHEN json_type(doc, '$.verified') = 'BOOLEAN' THEN CAST(doc ->> '$.verified' AS BOOLEAN) END AS verified,
  CASE WHEN json_type(doc, '$.reviewText') = 'VARCHAR' THEN doc ->> '$.reviewText' END AS review_text,
  CASE WHEN json_type(doc, '$.unixReviewTime') IN ('UBIGINT', 'BIGINT')
       THEN make_timestamp(CAST(doc ->> '$.unixReviewTime' AS BIGINT) * 1000000) END AS review_time,
  doc IS NULL AS malformed
FROM j
