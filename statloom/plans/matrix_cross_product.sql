-- Each matrix's transpose times the matrix: column pairs that some row has non-zero in both.
WITH r AS (SELECT row_number() OVER () AS r, matrix, vals FROM dense_matrix),
c AS (SELECT r, matrix, unnest(range(len(vals))) AS k, unnest(vals) AS v FROM r),
x AS (SELECT * FROM c WHERE v IS NOT NULL AND v <> 0)
SELECT a.matrix, CAST(a.k AS INTEGER) AS i, CAST(b.k AS INTEGER) AS j, sum(a.v * b.v) AS value
FROM x a JOIN x b USING (r) GROUP BY a.matrix, a.k, b.k
