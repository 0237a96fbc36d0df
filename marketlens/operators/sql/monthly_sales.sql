-- Monthly sales of delivered orders with items and a parseable purchase time.
WITH o AS (
  SELECT DISTINCT order_id, order_status,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchase
  FROM market_orders),
i AS (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM order_items),
r AS (SELECT DISTINCT order_id, review_id, review_score FROM order_reviews),
per_order AS (
  SELECT o.order_id, CAST(date_trunc('month', o.purchase) AS DATE) AS order_month,
    SUM(CASE WHEN i.price IS NOT NULL AND i.freight_value IS NOT NULL THEN i.price + i.freight_value END) AS order_value,
    SUM(i.price) AS product_revenue, SUM(i.freight_value) AS freight_revenue, COUNT(*) AS items
  FROM o JOIN i ON o.order_id = i.order_id
  WHERE o.order_status = 'delivered' AND o.purchase IS NOT NULL
  GROUP BY 1, 2),
scores AS (SELECT order_id, AVG(CAST(review_score AS DOUBLE)) AS s FROM r GROUP BY 1),
m AS (
  SELECT order_month, COUNT(*) AS n, SUM(order_value) AS rev, COUNT(order_value) AS valued,
    SUM(product_revenue) AS prod, SUM(freight_revenue) AS frt, SUM(items) AS items, AVG(s) AS score
  FROM per_order LEFT JOIN scores USING (order_id) GROUP BY 1)
SELECT order_month, CAST(n AS BIGINT) AS total_orders,
  CAST(rev AS DOUBLE) AS total_revenue, CAST(prod AS DOUBLE) AS product_revenue,
  CAST(frt AS DOUBLE) AS freight_revenue,
  sign(prod) * ((2 * abs(CAST(prod * 100 AS HUGEINT)) + items) // (2 * items)) / 100.0 AS avg_item_price,
  sign(rev) * ((2 * abs(CAST(rev * 100 AS HUGEINT)) + valued) // (2 * valued)) / 100.0 AS avg_order_value,
  ROUND(score, 2) AS avg_review_score
FROM m ORDER BY order_month
