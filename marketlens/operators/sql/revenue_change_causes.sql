-- A category's monthly change in revenue by volume, price and mix.
WITH o AS (
  SELECT DISTINCT order_id,
    CAST(DATE_TRUNC('month', TRY_STRPTIME(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS DATE) AS order_month
  FROM market_orders WHERE order_status = 'delivered'),
p AS (
  SELECT COALESCE(t.product_category_name_english, p.product_category_name, 'Unknown') AS category, i.product_id,
    order_month, COUNT(*) AS n, SUM(CAST(price AS DOUBLE)) AS r
  FROM (SELECT DISTINCT * FROM order_items) i JOIN o ON i.order_id = o.order_id
  LEFT JOIN products p ON i.product_id = p.product_id
  LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
  WHERE price IS NOT NULL AND order_month IS NOT NULL GROUP BY ALL),
c AS (SELECT category, order_month, SUM(n) AS n, SUM(r) AS r FROM p GROUP BY ALL),
e AS (SELECT a.category, a.order_month, SUM(a.n * (a.r / a.n - b.r / b.n)) AS price
      FROM p a JOIN p b ON a.product_id = b.product_id AND b.order_month = a.order_month - INTERVAL 1 MONTH
      GROUP BY ALL),
m AS (SELECT category, order_month FROM c
      UNION SELECT category, CAST(order_month + INTERVAL 1 MONTH AS DATE) FROM c),
f AS (SELECT m.category, m.order_month, COALESCE(a.n, 0) AS n1, COALESCE(a.r, 0) AS r1, COALESCE(b.n, 0) AS n0,
        COALESCE(b.r, 0) AS r0, COALESCE(e.price, 0) AS price
      FROM m LEFT JOIN c a ON a.category = m.category AND a.order_month = m.order_month
      LEFT JOIN c b ON b.category = m.category AND b.order_month = m.order_month - INTERVAL 1 MONTH
      LEFT JOIN e ON e.category = m.category AND e.order_month = m.order_month
      WHERE m.order_month BETWEEN DATE '2019-12-01' AND DATE '2021-09-01'),
v AS (SELECT *, CASE WHEN n0 = 0 THEN r1 - r0 ELSE (n1 - n0) * r0 / n0 END AS volume FROM f)
SELECT category, order_month, CAST(n1 AS BIGINT) AS total_items, ROUND(r1, 2) AS total_revenue,
  ROUND(r1 - r0, 2) AS revenue_change, ROUND(volume, 6) AS volume_effect, ROUND(price, 6) AS price_effect,
  ROUND(CASE WHEN n0 = 0 THEN 0 ELSE r1 - r0 - volume - price END, 6) AS mix_effect
FROM v
