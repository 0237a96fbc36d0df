-- Review rows per non-null score.
WITH r AS (SELECT DISTINCT order_id, review_id, review_score FROM order_reviews)
SELECT review_score, CAST(COUNT(*) AS BIGINT) AS total_reviews FROM r
WHERE review_score IS NOT NULL GROUP BY 1 ORDER BY 1
