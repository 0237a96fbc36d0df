-- Orders and share per status, largest first.
WITH o AS (SELECT DISTINCT order_id, order_status FROM market_orders),
c AS (SELECT order_status, COUNT(*) AS n FROM o GROUP BY 1)
SELECT order_status, CAST(n AS BIGINT) AS total_orders,
  ((20000 * n + (SELECT SUM(n) FROM c)) // (2 * (SELECT SUM(n) FROM c))) / 100.0 AS percentage
FROM c ORDER BY total_orders DESC, order_status NULLS FIRST
