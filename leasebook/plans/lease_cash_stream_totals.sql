-- Valid cash per lease of the paying invoice, each payment once.
WITH p AS (SELECT DISTINCT * FROM payments WHERE status_id IN (1, 3))
SELECT i.lease_id, COUNT(*) AS payments, CAST(COALESCE(SUM(p.amount), 0) AS DECIMAL(38, 4)) AS amount,
       MAX(p.payment_date) AS last_payment_date
FROM p JOIN invoices i ON i.invoice_id = p.invoice_id
GROUP BY i.lease_id
