-- Orders whose payments and items disagree, over every order id of the three tables.
WITH items AS (
    SELECT order_id, SUM(COALESCE(price, 0) + COALESCE(freight_value, 0)) AS item_value
    FROM (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM order_items)
    GROUP BY order_id
), paid AS (
    SELECT order_id, SUM(COALESCE(payment_value, 0)) AS paid_value
    FROM (SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payments)
    GROUP BY order_id
), ids AS (
    SELECT order_id FROM market_orders UNION SELECT order_id FROM items UNION SELECT order_id FROM paid
), found AS (
    SELECT ids.order_id, o.order_status, item_value, paid_value,
           COALESCE(paid_value, 0) - COALESCE(item_value, 0) AS difference,
           CASE WHEN o.order_id IS NULL THEN 'unknown_order'
                WHEN item_value IS NULL THEN 'no_items'
                WHEN paid_value IS NULL THEN 'no_payment'
                WHEN COALESCE(paid_value, 0) < COALESCE(item_value, 0) THEN 'underpaid'
                WHEN COALESCE(paid_value, 0) > COALESCE(item_value, 0) THEN 'overpaid' END AS finding
    FROM ids
    LEFT JOIN (SELECT DISTINCT order_id, order_status FROM market_orders) o ON o.order_id = ids.order_id
    LEFT JOIN items ON items.order_id = ids.order_id
    LEFT JOIN paid ON paid.order_id = ids.order_id
)
SELECT order_id, order_status, item_value::DOUBLE AS item_value, paid_value::DOUBLE AS paid_value,
       difference::DOUBLE AS difference, finding
FROM found WHERE finding IS NOT NULL
