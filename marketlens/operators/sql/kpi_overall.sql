-- Headline totals of delivered orders with items; sellers counted over all item rows.
WITH o AS (SELECT DISTINCT order_id, customer_id, order_status FROM market_orders),
i AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value FROM order_items),
r AS (SELECT DISTINCT order_id, review_id, review_score FROM order_reviews),
rows AS (SELECT i.*, o.customer_id FROM i JOIN o ON i.order_id = o.order_id WHERE o.order_status = 'delivered'),
per_order AS (
  SELECT order_id,
    SUM(CASE WHEN price IS NOT NULL AND freight_value IS NOT NULL THEN price + freight_value END) AS v
  FROM rows GROUP BY 1),
scores AS (SELECT order_id, AVG(CAST(review_score AS DOUBLE)) AS s FROM r GROUP BY 1),
money AS (SELECT SUM(v) AS rev, COUNT(v) AS valued, AVG(s) AS score
          FROM per_order LEFT JOIN scores USING (order_id))
SELECT CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_orders,
  CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS total_customers,
  CAST((SELECT COUNT(DISTINCT seller_id) FROM i) AS BIGINT) AS total_sellers,
  CAST(COUNT(DISTINCT product_id) AS BIGINT) AS total_products,
  CAST(COUNT(*) AS BIGINT) AS total_items_sold,
  CAST((SELECT rev FROM money) AS DOUBLE) AS total_revenue,
  (SELECT sign(rev) * ((2 * abs(CAST(rev * 100 AS HUGEINT)) + valued) // (2 * valued)) / 100.0 FROM money) AS avg_order_value,
  (SELECT ROUND(score, 2) FROM money) AS avg_review_score
FROM rows
