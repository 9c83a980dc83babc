-- Pooled (n, mean, population std) per group; each summary_id once; unusable parts add nothing.
WITH parts AS (SELECT DISTINCT summary_id, grp, n, mean, std FROM partial_moments),
live AS (SELECT * FROM parts WHERE n > 0 AND mean IS NOT NULL AND std IS NOT NULL),
c AS (SELECT grp, sum(n) AS big_n, sum(n * mean) / sum(n) AS m FROM live GROUP BY grp),
s AS (SELECT l.grp, sum(l.n * (l.std * l.std + (l.mean - c.m) * (l.mean - c.m))) AS ss FROM live l JOIN c USING (grp) GROUP BY l.grp)
SELECT g.grp, CAST(coalesce(c.big_n, 0) AS BIGINT) AS n, c.m AS mean, sqrt(s.ss / c.big_n) AS std
FROM (SELECT DISTINCT grp FROM parts) g LEFT JOIN c USING (grp) LEFT JOIN s USING (grp)
