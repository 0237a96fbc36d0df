-- On-time versus late delivered orders with an integer mean of calendar days.
WITH o AS (
  SELECT DISTINCT order_id, order_status,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchase,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered,
    CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS estimate
  FROM market_orders),
d AS (SELECT *, date_diff('day', CAST(purchase AS DATE), CAST(delivered AS DATE)) AS days FROM o
      WHERE order_status = 'delivered' AND delivered IS NOT NULL AND estimate IS NOT NULL),
a AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE delivered <= estimate) AS on_time,
        COUNT(*) FILTER (WHERE delivered > estimate) AS late, SUM(days) AS ds, COUNT(days) AS dn FROM d)
SELECT CAST(n AS BIGINT) AS total_delivered, CAST(on_time AS BIGINT) AS on_time, CAST(late AS BIGINT) AS late,
  ((20000 * on_time + n) // (2 * n)) / 100.0 AS on_time_pct,
  CAST(sign(ds) * (abs(ds) // dn) AS BIGINT) AS avg_delivery_days
FROM a
