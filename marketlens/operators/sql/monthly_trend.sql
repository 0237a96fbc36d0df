-- Delivered item rows per yyyy-MM: orders, price-only revenue, freight and mean price.
WITH o AS (
  SELECT DISTINCT order_id, order_status,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchase
  FROM market_orders),
i AS (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM order_items),
m AS (
  SELECT strftime(o.purchase, '%Y-%m') AS order_month, COUNT(DISTINCT o.order_id) AS n,
    SUM(i.price) AS rev, SUM(i.freight_value) AS frt, COUNT(i.price) AS priced
  FROM o JOIN i ON o.order_id = i.order_id
  WHERE o.order_status = 'delivered' AND o.purchase IS NOT NULL GROUP BY 1)
SELECT order_month, CAST(n AS BIGINT) AS total_orders, CAST(rev AS DOUBLE) AS total_revenue,
  CAST(frt AS DOUBLE) AS total_freight,
  sign(rev) * ((2 * abs(CAST(rev * 100 AS HUGEINT)) + priced) // (2 * priced)) / 100.0 AS avg_item_price
FROM m ORDER BY order_month
