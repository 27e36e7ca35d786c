-- Distinct payments sharing invoice, date and amount.
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT invoice_id, payment_date, amount, COUNT(*) AS payments,
       MIN(payment_id) AS first_payment_id, MAX(payment_id) AS last_payment_id
FROM p
WHERE payment_date IS NOT NULL AND amount IS NOT NULL AND status_id IS DISTINCT FROM 2
GROUP BY invoice_id, payment_date, amount
HAVING COUNT(*) >= 2
