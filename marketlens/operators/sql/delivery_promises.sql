-- Days within which 95% of a route's past orders arrived, tested on the orders since July 2021.
WITH o AS (
  SELECT DISTINCT order_id, customer_id,
    CAST(TRY_STRPTIME(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS bought,
    CAST(TRY_STRPTIME(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS arrived,
    CAST(TRY_STRPTIME(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS promised
  FROM market_orders WHERE order_status = 'delivered'),
r AS (
  SELECT DISTINCT o.order_id, s.seller_state, c.customer_state, arrived - bought AS days, promised - bought AS planned,
    bought < DATE '2021-07-01' AS past
  FROM o JOIN customers c ON o.customer_id = c.customer_id JOIN order_items i ON o.order_id = i.order_id
  JOIN sellers s ON i.seller_id = s.seller_id
  WHERE bought IS NOT NULL AND arrived IS NOT NULL AND promised IS NOT NULL
    AND c.customer_state IS NOT NULL AND s.seller_state IS NOT NULL),
p AS (SELECT seller_state, customer_state, QUANTILE_DISC(days, 0.95) AS promise_days
      FROM r WHERE past GROUP BY 1, 2)
SELECT seller_state, customer_state, COUNT(*) FILTER (past) AS past_orders,
  CAST(ANY_VALUE(promise_days) AS INT) AS promise_days, COUNT(*) FILTER (NOT past) AS test_orders,
  100 * AVG(CAST(days <= promise_days AS INT)) FILTER (NOT past) AS promise_kept_pct,
  100 * AVG(CAST(days <= planned AS INT)) FILTER (NOT past) AS estimate_kept_pct,
  AVG(planned) FILTER (NOT past) AS avg_estimated_days
FROM r LEFT JOIN p USING (seller_state, customer_state)
GROUP BY 1, 2
