-- Item-centred surviving ratings.
WITH r0 AS (
  SELECT reviewer_id, asin, overall AS rating, review_time, review_id FROM reviews WHERE overall IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reviewer_id, asin ORDER BY review_time DESC, review_id DESC) = 1),
r1 AS (SELECT * FROM r0 WHERE asin IN (SELECT asin FROM r0 GROUP BY asin HAVING count(*) >= 25)),
r AS (SELECT reviewer_id, asin, rating, CAST(round(rating * 10000) AS BIGINT) AS big_r FROM r1
      WHERE reviewer_id IN (SELECT reviewer_id FROM r1 GROUP BY reviewer_id HAVING count(*) >= 5)),
st AS (SELECT asin, count(*) AS n, sum(big_r) AS s, sum(CAST(big_r AS HUGEINT) * big_r) AS s2 FROM r GROUP BY asin),
c AS (SELECT r.asin, r.reviewer_id, r.rating, st.n * r.big_r - st.s AS e, st.n,
             st.n * (st.n * st.s2 - CAST(st.s AS HUGEINT) * st.s) AS q
      FROM r JOIN st USING (asin))
SELECT asin, reviewer_id, rating, CAST(e AS DOUBLE) / (n * 10000.0) AS centered FROM c
