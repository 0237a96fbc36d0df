-- Mean non-null review score per reviewed order.
WITH r AS (SELECT DISTINCT order_id, review_id, review_score FROM order_reviews)
SELECT order_id, AVG(CAST(review_score AS DOUBLE)) AS avg_review_score FROM r GROUP BY order_id
