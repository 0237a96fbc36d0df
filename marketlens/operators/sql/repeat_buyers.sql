-- One-time versus repeat buyers among persons over orders of every status.
WITH o AS (SELECT DISTINCT order_id, customer_id FROM market_orders),
p AS (SELECT c.customer_unique_id, COUNT(DISTINCT o.order_id) AS n
      FROM o JOIN customers c ON o.customer_id = c.customer_id GROUP BY 1),
a AS (SELECT COUNT(*) FILTER (WHERE n = 1) AS one, COUNT(*) FILTER (WHERE n > 1) AS rep, COUNT(*) AS t FROM p)
SELECT CAST(one AS BIGINT) AS one_time_buyers, CAST(rep AS BIGINT) AS repeat_buyers,
  CAST(t AS BIGINT) AS total_unique_customers, ((20000 * rep + t) // (2 * t)) / 100.0 AS repeat_rate_pct
FROM a
