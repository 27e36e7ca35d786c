-- Valid payments dated on or before the cut-off.
SELECT invoice_id, status_id, payment_date, amount, amount_vat FROM payments
WHERE status_id IN (1, 3) AND payment_date <= DATE '2023-11-30'
