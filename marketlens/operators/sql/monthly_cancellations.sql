-- All dated orders per purchase month: delivered, canceled and other statuses.
WITH o AS (
  SELECT DISTINCT order_id, order_status,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchase
  FROM market_orders),
m AS (
  SELECT CAST(date_trunc('month', purchase) AS DATE) AS order_month, COUNT(*) AS n,
    COUNT(*) FILTER (WHERE order_status = 'delivered') AS d,
    COUNT(*) FILTER (WHERE order_status = 'canceled') AS c,
    COUNT(*) FILTER (WHERE order_status NOT IN ('delivered', 'canceled')) AS x
  FROM o WHERE purchase IS NOT NULL GROUP BY 1)
SELECT order_month, CAST(n AS BIGINT) AS total_orders, CAST(d AS BIGINT) AS delivered_orders,
  CAST(c AS BIGINT) AS canceled_orders, CAST(x AS BIGINT) AS other_status_orders,
  ((20000 * c + n) // (2 * n)) / 100.0 AS cancellation_rate_pct,
  ((20000 * d + n) // (2 * n)) / 100.0 AS delivery_rate_pct
FROM m ORDER BY order_month
