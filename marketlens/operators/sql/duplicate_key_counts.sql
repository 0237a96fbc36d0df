-- Rows beyond the first per key value, NULLs counted as one value.
SELECT 'orders.order_id' AS key_column,
  CAST(COUNT(*) - COUNT(DISTINCT order_id) - MAX(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS duplicate_count
FROM market_orders
UNION ALL SELECT 'customers.customer_id', COUNT(*) - COUNT(DISTINCT customer_id) - MAX(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) FROM customers
UNION ALL SELECT 'products.product_id', COUNT(*) - COUNT(DISTINCT product_id) - MAX(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) FROM products
UNION ALL SELECT 'sellers.seller_id', COUNT(*) - COUNT(DISTINCT seller_id) - MAX(CASE WHEN seller_id IS NULL THEN 1 ELSE 0 END) FROM sellers
UNION ALL SELECT 'reviews.review_id', COUNT(*) - COUNT(DISTINCT review_id) - MAX(CASE WHEN review_id IS NULL THEN 1 ELSE 0 END) FROM order_reviews
