-- Late deliveries per seller, split by late dispatch and transit.
WITH orders AS (
    SELECT DISTINCT order_id, TRY_STRPTIME(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') AS dispatched,
           COALESCE(EPOCH(TRY_STRPTIME(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S'))
                    - EPOCH(TRY_STRPTIME(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S')) >= 86400, FALSE) AS late
    FROM market_orders WHERE order_status = 'delivered'
), shipped AS (
    SELECT order_id, seller_id, MAX(TRY_STRPTIME(shipping_limit_date, '%Y-%m-%d %H:%M:%S')) AS latest
    FROM order_items WHERE seller_id IS NOT NULL GROUP BY ALL
)
SELECT seller_id, COUNT(*) AS total_orders,
       COUNT(*) FILTER (dispatched > latest) AS late_dispatches,
       COUNT(*) FILTER (late) AS late_orders,
       COUNT(*) FILTER (late AND dispatched > latest) AS late_after_late_dispatch,
       COUNT(*) FILTER (late AND dispatched <= latest) AS late_in_transit
FROM shipped JOIN orders USING (order_id)
GROUP BY seller_id
