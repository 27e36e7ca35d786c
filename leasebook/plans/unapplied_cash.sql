-- Valid cash by the cut-off, by the first reason it does not reach a live instalment.
WITH p AS (SELECT * FROM payments WHERE status_id IN (1, 3) AND payment_date <= DATE '2023-11-30'),
vi AS (SELECT * FROM invoices WHERE status_id IN (1, 3, 4)),
tagged AS (
    SELECT p.amount,
           CASE WHEN NOT EXISTS (SELECT 1 FROM invoices i WHERE i.invoice_id = p.invoice_id) THEN 'unknown_invoice'
                WHEN NOT EXISTS (SELECT 1 FROM vi WHERE vi.invoice_id = p.invoice_id) THEN 'invalid_invoice'
                WHEN NOT EXISTS (SELECT 1 FROM vi JOIN cashflows c
                                   ON c.cashflow_id = vi.cashflow_id AND c.lease_id = vi.lease_id
                                 WHERE vi.invoice_id = p.invoice_id) THEN 'lease_mismatch'
                WHEN NOT EXISTS (SELECT 1 FROM vi JOIN cashflows c
                                   ON c.cashflow_id = vi.cashflow_id AND c.lease_id = vi.lease_id
                                 JOIN leases l ON l.lease_id = c.lease_id
                                 WHERE vi.invoice_id = p.invoice_id
                                   AND c.sync_status = 'Active' AND c.is_initial = 0) THEN 'not_live'
                ELSE 'applied' END AS reason
    FROM p
)
SELECT reason, COUNT(*) AS payments, CAST(SUM(amount) AS DECIMAL(38, 4)) AS amount
FROM tagged GROUP BY reason
