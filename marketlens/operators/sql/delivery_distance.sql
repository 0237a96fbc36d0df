-- Great-circle distance between customer and seller of delivered orders, with delay.
WITH centers AS (
    SELECT prefix, AVG(lat) AS lat, AVG(lng) AS lng
    FROM (SELECT DISTINCT geolocation_zip_code_prefix AS prefix, geolocation_lat AS lat, geolocation_lng AS lng
          FROM geolocation
          WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34)
    GROUP BY prefix
), orders AS (
    SELECT DISTINCT order_id, customer_id,
           EPOCH(TRY_STRPTIME(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS bought,
           EPOCH(TRY_STRPTIME(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S')) AS delivered,
           EPOCH(TRY_STRPTIME(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S')) AS estimated
    FROM market_orders WHERE order_status = 'delivered'
), shipped AS (
    SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL
)
SELECT o.order_id, i.seller_id,
       2 * 6371 * ASIN(SQRT(LEAST(
           POW(SIN(RADIANS(b.lat - a.lat) / 2), 2)
           + COS(RADIANS(a.lat)) * COS(RADIANS(b.lat)) * POW(SIN(RADIANS(b.lng - a.lng) / 2), 2),
           CASE WHEN a.lat IS NOT NULL AND b.lat IS NOT NULL THEN 1.0 END))) AS distance_km,
       FLOOR((delivered - bought) / 86400)::BIGINT AS delivery_days,
       FLOOR((delivered - estimated) / 86400)::BIGINT AS delivery_delay_days,
       COALESCE(delivered - estimated >= 86400, FALSE)::INT AS is_late_delivery
FROM orders o
JOIN shipped i ON i.order_id = o.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN sellers s ON s.seller_id = i.seller_id
LEFT JOIN centers a ON a.prefix = c.customer_zip_code_prefix
LEFT JOIN centers b ON b.prefix = s.seller_zip_code_prefix
