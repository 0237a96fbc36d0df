-- Delivered sales for every combination of month, customer state and category, with all subtotals.
WITH o AS (
  SELECT DISTINCT order_id, customer_id,
    CAST(DATE_TRUNC('month', TRY_STRPTIME(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS DATE) AS order_month
  FROM market_orders WHERE order_status = 'delivered'),
s AS (SELECT order_id, AVG(CAST(review_score AS DOUBLE)) AS score
      FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY 1),
rows AS (
  SELECT o.order_id, o.order_month, COALESCE(c.customer_state, 'Unknown') AS customer_state,
    COALESCE(t.product_category_name_english, p.product_category_name, 'Unknown') AS category,
    c.customer_unique_id AS person, i.price + i.freight_value AS amount, s.score
  FROM (SELECT DISTINCT * FROM order_items) i JOIN o ON i.order_id = o.order_id
  LEFT JOIN customers c ON o.customer_id = c.customer_id
  LEFT JOIN products p ON i.product_id = p.product_id
  LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
  LEFT JOIN s ON o.order_id = s.order_id
  WHERE o.order_month IS NOT NULL),
sums AS (SELECT order_month, customer_state, category, COUNT(DISTINCT order_id) AS total_orders,
           COUNT(DISTINCT person) AS total_customers, COUNT(*) AS total_items,
           CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS total_revenue
         FROM rows GROUP BY CUBE (order_month, customer_state, category)),
scores AS (SELECT order_month, customer_state, category, AVG(score) AS avg_review_score
           FROM (SELECT order_month, customer_state, category, order_id, ANY_VALUE(score) AS score
                 FROM rows GROUP BY GROUPING SETS (
                   (order_id, order_month, customer_state, category), (order_id, order_month, customer_state),
                   (order_id, order_month, category), (order_id, customer_state, category),
                   (order_id, order_month), (order_id, customer_state), (order_id, category), (order_id)))
           GROUP BY 1, 2, 3)
SELECT sums.*, avg_review_score FROM sums JOIN scores
  ON sums.order_month IS NOT DISTINCT FROM scores.order_month
  AND sums.customer_state IS NOT DISTINCT FROM scores.customer_state
  AND sums.category IS NOT DISTINCT FROM scores.category
