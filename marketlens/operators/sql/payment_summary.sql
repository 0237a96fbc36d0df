-- Per paid order: exact total, mean installments and sorted distinct payment types.
WITH p AS (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
           FROM order_payments)
SELECT order_id, CAST(SUM(payment_value) AS DOUBLE) AS total_payment_value,
  AVG(CAST(payment_installments AS DOUBLE)) AS avg_installments,
  COALESCE(array_to_string(list_sort(list_distinct(list(payment_type))), ', '), '') AS payment_types
FROM p GROUP BY order_id
