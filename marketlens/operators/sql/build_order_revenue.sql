-- Totals per delivered order that has items.
WITH o AS (
  SELECT DISTINCT order_id, customer_id, order_status,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchase
  FROM market_orders),
i AS (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM order_items)
SELECT o.order_id, o.customer_id, CAST(date_trunc('month', o.purchase) AS DATE) AS order_month,
  CAST(SUM(CASE WHEN i.price IS NOT NULL AND i.freight_value IS NOT NULL THEN i.price + i.freight_value END) AS DOUBLE) AS order_value,
  CAST(SUM(i.price) AS DOUBLE) AS product_revenue, CAST(SUM(i.freight_value) AS DOUBLE) AS freight_revenue,
  CAST(COUNT(*) AS BIGINT) AS total_items
FROM o JOIN i ON o.order_id = i.order_id
WHERE o.order_status = 'delivered'
GROUP BY o.order_id, o.customer_id, 3
