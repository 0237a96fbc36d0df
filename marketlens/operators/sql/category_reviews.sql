-- Review statistics per category over review-and-item pairs of known orders.
WITH o AS (SELECT DISTINCT order_id FROM market_orders),
r AS (SELECT DISTINCT order_id, review_id, review_score FROM order_reviews),
i AS (SELECT DISTINCT order_id, order_item_id, product_id FROM order_items),
pairs AS (
  SELECT r.review_score,
    COALESCE(t.product_category_name_english, p.product_category_name, 'Unknown') AS category
  FROM r JOIN o ON r.order_id = o.order_id
  JOIN i ON r.order_id = i.order_id
  JOIN products p ON i.product_id = p.product_id
  LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name),
c AS (SELECT category, COUNT(*) AS n, AVG(CAST(review_score AS DOUBLE)) AS s,
        COUNT(*) FILTER (WHERE review_score = 5) AS five, COUNT(*) FILTER (WHERE review_score = 1) AS one
      FROM pairs GROUP BY 1)
SELECT category, CAST(n AS BIGINT) AS total_reviews, ROUND(s, 2) AS avg_score,
  CAST(five AS BIGINT) AS five_star, CAST(one AS BIGINT) AS one_star
FROM c WHERE n > 100 ORDER BY avg_score DESC NULLS LAST, category
