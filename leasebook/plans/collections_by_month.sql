-- Valid cash per month of payment and lease currency, each payment once.
WITH p AS (SELECT DISTINCT * FROM payments WHERE status_id IN (1, 3) AND payment_date IS NOT NULL)
SELECT date_trunc('month', p.payment_date)::DATE AS month_start, l.currency,
       COUNT(*) AS payments,
       CAST(COALESCE(SUM(p.amount), 0) AS DECIMAL(38, 4)) AS amount,
       CAST(COALESCE(SUM(p.amount_vat), 0) AS DECIMAL(38, 4)) AS amount_vat
FROM p
LEFT JOIN invoices i ON i.invoice_id = p.invoice_id
LEFT JOIN leases l ON l.lease_id = i.lease_id
GROUP BY 1, 2
