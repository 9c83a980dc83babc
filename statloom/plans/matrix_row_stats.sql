-- Per matrix: rows, non-zero cells and the widest row.
SELECT matrix, count(*) AS n_rows,
       CAST(sum(coalesce(len(list_filter(vals, lambda v: v IS NOT NULL AND v <> 0)), 0)) AS BIGINT) AS nonzero,
       CAST(max(coalesce(len(vals), 0)) AS INTEGER) AS width
FROM dense_matrix GROUP BY matrix
