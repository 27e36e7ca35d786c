-- The open invoice nearest in time to each unmatched payment, among those that bill its amount.
WITH cash AS (
    SELECT DISTINCT ON (payment_id) payment_id, amount, payment_date FROM payments
    WHERE status_id IN (1, 3) AND invoice_id NOT IN (SELECT invoice_id FROM invoices)
),
vat AS (
    SELECT cashflow_id, lease_id, SUM(vat_kept) AS vat_kept FROM instalment_vat GROUP BY 1, 2
),
due AS (
    SELECT DISTINCT i.invoice_id, i.lease_id, c.due_date,
           COALESCE(c.instalment, 0) + COALESCE(c.residual_value, 0) + COALESCE(c.buyout, 0)
           + COALESCE(v.vat_kept, 0) AS bill
    FROM invoices i
    JOIN cashflows c ON c.cashflow_id = i.cashflow_id AND c.lease_id = i.lease_id
    LEFT JOIN vat v ON v.cashflow_id = c.cashflow_id AND v.lease_id = c.lease_id
    WHERE i.status_id IN (1, 3, 4) AND c.sync_status = 'Active' AND c.is_initial = 0
      AND i.invoice_id NOT IN (SELECT invoice_id FROM payments WHERE status_id IN (1, 3))
),
ranked AS (
    SELECT cash.*, due.invoice_id, due.lease_id, cash.payment_date - due.due_date AS days_late,
           ROW_NUMBER() OVER (PARTITION BY cash.payment_id
                              ORDER BY ABS(cash.payment_date - due.due_date), due.invoice_id) AS place
    FROM cash LEFT JOIN due ON due.bill = cash.amount AND cash.payment_date IS NOT NULL
)
SELECT payment_id, amount, payment_date, invoice_id, lease_id, CAST(days_late AS INTEGER),
       CASE WHEN invoice_id IS NULL THEN 0 ELSE COUNT(*) OVER (PARTITION BY invoice_id) - 1 END AS rivals
FROM ranked WHERE place = 1
