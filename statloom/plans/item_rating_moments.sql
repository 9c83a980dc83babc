-- Per product: raters, mean and population std of latest ratings.
WITH r0 AS (
  SELECT reviewer_id, asin, overall AS rating, review_time, review_id FROM reviews WHERE overall IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reviewer_id, asin ORDER BY review_time DESC, review_id DESC) = 1)
SELECT asin, count(*) AS n, avg(rating) AS mean, stddev_pop(rating) AS std FROM r0 GROUP BY asin
