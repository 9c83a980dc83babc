-- Non-zero, non-NULL cells of the dense rows, j 0-based.
SELECT matrix, i, j, value FROM (
  SELECT matrix, row_id AS i, CAST(unnest(range(0, len(vals))) AS INTEGER) AS j, unnest(vals) AS value
  FROM dense_matrix WHERE vals IS NOT NULL)
WHERE value IS NOT NULL AND value <> 0
