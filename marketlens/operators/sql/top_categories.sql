-- Top ten categories by price-only revenue over all item rows of any status.
WITH i AS (SELECT DISTINCT order_id, order_item_id, product_id, price FROM order_items),
rows AS (
  SELECT i.*, COALESCE(t.product_category_name_english, p.product_category_name, 'Unknown') AS category
  FROM i JOIN products p ON i.product_id = p.product_id
  LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name),
c AS (SELECT category, COUNT(DISTINCT order_id) AS n, SUM(price) AS rev, COUNT(price) AS priced
      FROM rows GROUP BY 1)
SELECT category, CAST(n AS BIGINT) AS total_orders, CAST(rev AS DOUBLE) AS total_revenue,
  sign(rev) * ((2 * abs(CAST(rev * 100 AS HUGEINT)) + priced) // (2 * priced)) / 100.0 AS avg_price
FROM c ORDER BY total_revenue DESC NULLS LAST, category LIMIT 10
