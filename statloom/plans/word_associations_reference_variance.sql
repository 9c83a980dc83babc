-- Substring shares, all-pairs standard error, p times 1000 uncapped, both models.
WITH src AS (SELECT review_id AS id, review_text AS text, overall AS y, verified AS v FROM reviews),
t AS (SELECT id, lower(replace(text, 'İ', 'i' || chr(775))) AS lt, regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[.,!?;"]|[#@]?[a-z0-9_-]+(?:''[a-z]{1,3})?') AS ts, y, v AS zb FROM src WHERE text IS NOT NULL),
vocab AS (SELECT token AS word FROM (SELECT unnest(ts) AS token FROM t) GROUP BY token ORDER BY count(*) DESC, token LIMIT 1000),
v AS (SELECT id, lt, ts, len(ts) AS nt, y, CAST(zb AS INTEGER) AS z FROM t WHERE len(ts) > 0 AND y IS NOT NULL AND zb IS NOT NULL),

dense AS (SELECT w.word, ((length(v.lt) - length(replace(v.lt, w.word, ''))) // length(w.word)) / v.nt AS x, v.y, v.z FROM v CROSS JOIN vocab w ),
g AS (SELECT count(*) AS n, var_pop(y) AS vy, var_pop(z) AS vz, covar_pop(y, z) AS cyz FROM v),
s AS (SELECT word, var_pop(x) AS vx, covar_pop(x, y) AS cxy, covar_pop(x, z) AS cxz FROM dense GROUP BY word),
r AS (
  SELECT s.word, g.n, g.vz,
    CASE WHEN s.vx > 0 AND g.vy > 0 THEN s.cxy / sqrt(s.vx * g.vy) END AS rxy,
    CASE WHEN s.vx > 0 AND g.vz > 0 THEN s.cxz / sqrt(s.vx * g.vz) END AS rxz,
    CASE WHEN g.vz > 0 AND g.vy > 0 THEN g.cyz / sqrt(g.vz * g.vy) END AS rzy
  FROM s, g),
m_simple AS (SELECT 'simple' AS model, word, n, rxy AS beta, rxy * rxy AS r2, 1.0 AS vif, n - 2 AS dof FROM r),
f_simple AS (SELECT model, word, n, CASE WHEN dof > 0 THEN beta END AS beta, CASE WHEN beta IS NULL OR dof <= 0 THEN NULL ELSE beta / sqrt(n * (1 + r2) / dof) END AS t, CAST(dof AS BIGINT) AS dof FROM m_simple),
m_controlled AS (SELECT 'controlled' AS model, word, n,
    CASE WHEN vz > 0 THEN CASE WHEN 1 - rxz * rxz > 0 THEN (rxy - rxz * rzy) / (1 - rxz * rxz) END ELSE rxy END AS beta,
    CASE WHEN vz > 0 THEN (rxy * rxy + rzy * rzy - 2 * rxy * rzy * rxz) / (1 - rxz * rxz) ELSE rxy * rxy END AS r2,
    CASE WHEN vz > 0 THEN 1 / (1 - rxz * rxz) ELSE 1.0 END AS vif,
    CASE WHEN vz > 0 THEN n - 3 ELSE n - 2 END AS dof
  FROM r),
f_controlled AS (SELECT model, word, n, CASE WHEN dof > 0 THEN beta END AS beta, CASE WHEN beta IS NULL OR dof <= 0 THEN NULL ELSE beta / sqrt(n * (1 + r2) / dof) END AS t, CAST(dof AS BIGINT) AS dof FROM m_controlled),
fits AS (SELECT * FROM f_simple UNION ALL SELECT * FROM f_controlled),
lim AS (
  SELECT model, word, dof, atan2(sqrt(dof), abs(t)) AS th1,
         asin(sin(atan2(sqrt(dof), abs(t))) * exp(-40.0 / greatest(dof - 1, 1))) AS th0
  FROM fits WHERE t IS NOT NULL AND NOT isnan(t) AND NOT isinf(t) AND dof > 0),
grid AS (
  SELECT model, word, dof, th0, th1, k,
         CASE WHEN k = 0 OR k = 20000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END AS wt,
         th0 + (th1 - th0) * k / 20000.0 AS th
  FROM lim, range(0, 20001) rg(k)),
integ AS (
  SELECT model, word,
         (any_value(th1) - any_value(th0)) / 60000.0 * 2 / sqrt(pi())
         * sum(wt * exp(lgamma((dof + 1) / 2.0) - lgamma(dof / 2.0) + (dof - 1) * ln(sin(th)))) AS p
  FROM grid GROUP BY model, word),
tested AS (
  SELECT f.model, f.word, f.n, f.beta, f.t, f.dof,
         CASE WHEN f.t IS NULL OR isnan(f.t) OR f.dof <= 0 THEN NULL WHEN isinf(f.t) THEN 0.0 ELSE i.p END AS p
  FROM fits f LEFT JOIN integ i USING (model, word))
SELECT model, word, n, beta, t, dof, p, p * 1000 AS p_scaled FROM tested
