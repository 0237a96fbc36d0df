-- Buying of each month's first-time buyers in that month and every later one.
WITH values_ AS (
    SELECT order_id, SUM(price + freight_value) AS value
    FROM (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM order_items)
    GROUP BY order_id
), bought AS (
    SELECT c.customer_unique_id AS person, o.order_id, v.value,
           DATE_TRUNC('month', TRY_STRPTIME(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'))::DATE AS month
    FROM (SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp FROM market_orders) o
    JOIN customers c USING (customer_id)
    LEFT JOIN values_ v ON v.order_id = o.order_id
    WHERE order_status = 'delivered' AND TRY_STRPTIME(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), cohorts AS (
    SELECT person, MIN(month) AS cohort_month FROM bought GROUP BY person
), sizes AS (
    SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_month
), grid AS (
    SELECT cohort_month, cohort_size,
           UNNEST(RANGE(0, DATE_DIFF('month', cohort_month, (SELECT MAX(month) FROM bought)) + 1))::INT AS months_since
    FROM sizes
), active AS (
    SELECT cohort_month, DATE_DIFF('month', cohort_month, month) AS months_since,
           COUNT(DISTINCT person) AS active_customers, COUNT(*) AS total_orders, SUM(value) AS revenue
    FROM bought JOIN cohorts USING (person) GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, COALESCE(active_customers, 0) AS active_customers,
       ROUND(100.0 * COALESCE(active_customers, 0) / cohort_size, 2)::DOUBLE AS retention_pct,
       COALESCE(total_orders, 0) AS total_orders, COALESCE(revenue, 0)::DOUBLE AS total_revenue
FROM grid LEFT JOIN active USING (cohort_month, months_since)
ORDER BY cohort_month, months_since
