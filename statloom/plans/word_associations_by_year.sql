-- The association tests per UTC year of review time, both models, over the corpus-wide
-- vocabulary; a word is tested in a year when some valid review of that year contains it.
WITH src AS (SELECT review_id AS id, review_text AS text, overall AS y, verified AS v,
                    year(review_time AT TIME ZONE 'UTC') AS yr FROM reviews),
t AS (SELECT id, yr, regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[.,!?;"]|[#@]?[a-z0-9_-]+(?:''[a-z]{1,3})?') AS ts, y, v AS zb FROM src WHERE text IS NOT NULL),
vocab AS (SELECT token AS word, row_number() OVER (ORDER BY count(*) DESC, token) AS rnk FROM (SELECT unnest(ts) AS token FROM t) GROUP BY token ORDER BY count(*) DESC, token LIMIT 1000),
v AS (SELECT id, yr, ts, len(ts) AS nt, y, CAST(zb AS INTEGER) AS z FROM t WHERE len(ts) > 0 AND y IS NOT NULL AND zb IS NOT NULL AND yr IS NOT NULL),
c AS (SELECT id, word, count(*) AS cnt FROM (SELECT id, unnest(ts) AS word FROM v) GROUP BY id, word),
present AS (SELECT DISTINCT v.yr, c.word FROM c JOIN v USING (id) JOIN vocab USING (word)),
dense AS (SELECT p.yr, p.word, coalesce(c.cnt, 0) / v.nt AS x, v.y, v.z
          FROM present p JOIN v ON v.yr = p.yr LEFT JOIN c ON c.id = v.id AND c.word = p.word),
g AS (SELECT yr, count(*) AS n, var_pop(y) AS vy, var_pop(z) AS vz, covar_pop(y, z) AS cyz FROM v GROUP BY yr),
s AS (SELECT yr, word, var_pop(x) AS vx, covar_pop(x, y) AS cxy, covar_pop(x, z) AS cxz FROM dense GROUP BY yr, word),
r AS (
  SELECT s.yr, s.word, g.n, g.vz,
    CASE WHEN s.vx > 0 AND g.vy > 0 THEN s.cxy / sqrt(s.vx * g.vy) END AS rxy,
    CASE WHEN s.vx > 0 AND g.vz > 0 THEN s.cxz / sqrt(s.vx * g.vz) END AS rxz,
    CASE WHEN g.vz > 0 AND g.vy > 0 THEN g.cyz / sqrt(g.vz * g.vy) END AS rzy
  FROM s JOIN g USING (yr)),
m AS (
  SELECT 'simple' AS model, yr, word, n, rxy AS beta, rxy * rxy AS r2, 1.0 AS vif, n - 2 AS dof FROM r
  UNION ALL
  SELECT 'controlled', yr, word, n,
    CASE WHEN vz > 0 THEN CASE WHEN 1 - rxz * rxz > 0 THEN (rxy - rxz * rzy) / (1 - rxz * rxz) END ELSE rxy END,
    CASE WHEN vz > 0 THEN (rxy * rxy + rzy * rzy - 2 * rxy * rzy * rxz) / (1 - rxz * rxz) ELSE rxy * rxy END,
    CASE WHEN vz > 0 THEN 1 / (1 - rxz * rxz) ELSE 1.0 END,
    CASE WHEN vz > 0 THEN n - 3 ELSE n - 2 END
  FROM r),
fits AS (SELECT model, yr, word, n, CASE WHEN dof > 0 THEN beta END AS beta, CASE WHEN beta IS NULL OR dof <= 0 THEN NULL
         WHEN 1 - r2 > 0 THEN beta / sqrt((1 - r2) * vif / dof)
         WHEN beta > 0 THEN CAST('infinity' AS DOUBLE) WHEN beta < 0 THEN CAST('-infinity' AS DOUBLE)
         ELSE CAST('nan' AS DOUBLE) END AS t, CAST(dof AS BIGINT) AS dof FROM m),
lim AS (
  SELECT model, yr, word, dof, atan2(sqrt(dof), abs(t)) AS th1,
         asin(sin(atan2(sqrt(dof), abs(t))) * exp(-40.0 / greatest(dof - 1, 1))) AS th0
  FROM fits WHERE t IS NOT NULL AND NOT isnan(t) AND NOT isinf(t) AND dof > 0),
grid AS (
  SELECT model, yr, word, dof, th0, th1, k,
         CASE WHEN k = 0 OR k = 20000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END AS wt,
         th0 + (th1 - th0) * k / 20000.0 AS th
  FROM lim, range(0, 20001) rg(k)),
integ AS (
  SELECT model, yr, word,
         (any_value(th1) - any_value(th0)) / 60000.0 * 2 / sqrt(pi())
         * sum(wt * exp(lgamma((dof + 1) / 2.0) - lgamma(dof / 2.0) + (dof - 1) * ln(sin(th)))) AS p
  FROM grid GROUP BY model, yr, word),
tested AS (
  SELECT f.model, f.yr, f.word, f.n, f.beta, f.t, f.dof,
         CASE WHEN f.t IS NULL OR isnan(f.t) OR f.dof <= 0 THEN NULL WHEN isinf(f.t) THEN 0.0 ELSE i.p END AS p
  FROM fits f LEFT JOIN integ i USING (model, yr, word))
SELECT CAST(yr AS INTEGER) AS year, model, word, n, beta, t, dof, p,
       CASE WHEN p IS NOT NULL THEN least(1.0, p * count(p) OVER (PARTITION BY yr, model)) END AS p_bonferroni
FROM tested
