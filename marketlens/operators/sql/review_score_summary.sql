-- Reviews with an id per non-null score, and their share.
WITH r AS (SELECT DISTINCT order_id, review_id, review_score FROM order_reviews),
c AS (SELECT review_score, COUNT(review_id) AS n FROM r WHERE review_score IS NOT NULL GROUP BY 1)
SELECT review_score, CAST(n AS BIGINT) AS total_reviews,
  ((20000 * n + (SELECT SUM(n) FROM c)) // (2 * (SELECT SUM(n) FROM c))) / 100.0 AS percentage
FROM c ORDER BY review_score
