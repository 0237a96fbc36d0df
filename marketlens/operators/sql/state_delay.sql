-- States by integer mean calendar-day delay against the estimate, top fifteen.
WITH o AS (
  SELECT DISTINCT order_id, customer_id, order_status,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered,
    CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS estimate
  FROM market_orders),
d AS (SELECT c.customer_state, o.delivered, o.estimate,
        date_diff('day', CAST(o.estimate AS DATE), CAST(o.delivered AS DATE)) AS delay
      FROM o JOIN customers c ON o.customer_id = c.customer_id
      WHERE o.order_status = 'delivered' AND o.delivered IS NOT NULL),
a AS (SELECT customer_state, COUNT(*) AS n, SUM(delay) AS s, COUNT(delay) AS k,
        COUNT(*) FILTER (WHERE delivered > estimate) AS late FROM d GROUP BY 1)
SELECT customer_state, CAST(n AS BIGINT) AS total_orders,
  CAST(CASE WHEN k > 0 THEN sign(s) * (abs(s) // k) END AS BIGINT) AS avg_delay_days,
  CAST(late AS BIGINT) AS late_orders
FROM a ORDER BY avg_delay_days DESC NULLS LAST, customer_state LIMIT 15
