-- Top ten sellers by price-only revenue, each item repeated once per review of its order.
WITH o AS (SELECT DISTINCT order_id, order_status FROM market_orders),
i AS (SELECT DISTINCT order_id, order_item_id, seller_id, price FROM order_items),
r AS (SELECT DISTINCT order_id, review_id, review_score FROM order_reviews),
rows AS (
  SELECT i.order_id, i.price, s.seller_id, s.seller_city, s.seller_state, r.review_score
  FROM i JOIN o ON i.order_id = o.order_id
  JOIN sellers s ON i.seller_id = s.seller_id
  LEFT JOIN r ON i.order_id = r.order_id
  WHERE o.order_status = 'delivered'),
c AS (SELECT seller_id, seller_city, seller_state, COUNT(DISTINCT order_id) AS n, SUM(price) AS rev,
        SUM(review_score) AS ss, COUNT(review_score) AS sn FROM rows GROUP BY 1, 2, 3)
SELECT seller_id, seller_city, seller_state, CAST(n AS BIGINT) AS total_orders,
  CAST(rev AS DOUBLE) AS total_revenue,
  CAST(CASE WHEN sn > 0 THEN sign(ss) * (abs(ss) // sn) END AS DOUBLE) AS avg_review_score
FROM c ORDER BY total_revenue DESC NULLS LAST, seller_id LIMIT 10
