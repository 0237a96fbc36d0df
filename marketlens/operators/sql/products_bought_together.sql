-- Pairs of products that share delivered orders, with their lift over chance.
WITH baskets AS (
    SELECT DISTINCT i.order_id, i.product_id
    FROM order_items i JOIN market_orders o ON o.order_id = i.order_id
    WHERE o.order_status = 'delivered'
), sizes AS (
    SELECT product_id, COUNT(*) AS orders FROM baskets GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT product_a, product_b, orders_together, sa.orders AS orders_a, sb.orders AS orders_b,
       orders_together::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM baskets)
           / (sa.orders::DOUBLE * sb.orders) AS lift
FROM pairs
JOIN sizes sa ON sa.product_id = product_a
JOIN sizes sb ON sb.product_id = product_b
