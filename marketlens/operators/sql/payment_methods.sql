-- Per payment type: orders, total and mean amount, mean installments to one place.
WITH p AS (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
           FROM order_payments),
c AS (SELECT payment_type, COUNT(DISTINCT order_id) AS n, SUM(payment_value) AS v, COUNT(payment_value) AS vn,
        SUM(payment_installments) AS inst, COUNT(payment_installments) AS instn FROM p GROUP BY 1)
SELECT payment_type, CAST(n AS BIGINT) AS total_orders, CAST(v AS DOUBLE) AS total_payment_value,
  sign(v) * ((2 * abs(CAST(v * 100 AS HUGEINT)) + vn) // (2 * vn)) / 100.0 AS avg_payment_value,
  sign(inst) * ((20 * abs(inst) + instn) // (2 * instn)) / 10.0 AS avg_installments
FROM c ORDER BY total_orders DESC, payment_type NULLS FIRST
