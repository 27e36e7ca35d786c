-- Payment ids delivered more than once.
SELECT payment_id, COUNT(*) AS copies, MAX(amount) AS amount
FROM payments GROUP BY payment_id HAVING COUNT(*) > 1
