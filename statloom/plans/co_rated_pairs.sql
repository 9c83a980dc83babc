-- Common reviewers and centred dot product of each surviving target with every other product.
WITH r0 AS (
  SELECT reviewer_id, asin, overall AS rating, review_time, review_id FROM reviews WHERE overall IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reviewer_id, asin ORDER BY review_time DESC, review_id DESC) = 1),
r1 AS (SELECT * FROM r0 WHERE asin IN (SELECT asin FROM r0 GROUP BY asin HAVING count(*) >= 25)),
r AS (SELECT reviewer_id, asin, rating, CAST(round(rating * 10000) AS BIGINT) AS big_r FROM r1
      WHERE reviewer_id IN (SELECT reviewer_id FROM r1 GROUP BY reviewer_id HAVING count(*) >= 5)),
st AS (SELECT asin, count(*) AS n, sum(big_r) AS s, sum(CAST(big_r AS HUGEINT) * big_r) AS s2 FROM r GROUP BY asin),
c AS (SELECT r.asin, r.reviewer_id, r.rating, st.n * r.big_r - st.s AS e, st.n,
             st.n * (st.n * st.s2 - CAST(st.s AS HUGEINT) * st.s) AS q
      FROM r JOIN st USING (asin)), tg AS (SELECT DISTINCT asin FROM targets WHERE asin IN (SELECT asin FROM r)),
pairs AS (
  SELECT t.asin AS target, j.asin AS neighbor, count(*) AS n_common,
         sum(CAST(t.e AS HUGEINT) * j.e) AS dot, any_value(t.q) AS qt, any_value(j.q) AS qj,
         any_value(t.n) AS nt, any_value(j.n) AS nj
  FROM c t JOIN c j ON t.reviewer_id = j.reviewer_id AND t.asin <> j.asin
  WHERE t.asin IN (SELECT asin FROM tg)
  GROUP BY t.asin, j.asin),
sims AS (
  SELECT target, neighbor, n_common,
         least(CAST(dot AS DOUBLE) / (sqrt(CAST(qt AS DOUBLE)) * sqrt(CAST(qj AS DOUBLE))), 1.0) AS similarity
  FROM pairs WHERE n_common >= 2 AND dot > 0 AND qt > 0 AND qj > 0),
pred AS (
  SELECT s.target AS asin, r.reviewer_id, count(*) AS n_neighbors,
         sum(s.similarity * r.rating) / sum(s.similarity) AS rating
  FROM sims s JOIN r ON r.asin = s.neighbor
  WHERE NOT EXISTS (SELECT 1 FROM r k WHERE k.asin = s.target AND k.reviewer_id = r.reviewer_id)
  GROUP BY s.target, r.reviewer_id HAVING count(*) >= 2)
SELECT target, neighbor, n_common, CAST(dot AS DOUBLE) / (CAST(nt AS DOUBLE) * nj * 1e8) AS dot FROM pairs
