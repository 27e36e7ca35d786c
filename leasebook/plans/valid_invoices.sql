-- Invoices with status 1, 3 or 4.
SELECT invoice_id, cashflow_id, lease_id, status_id, is_initial FROM invoices WHERE status_id IN (1, 3, 4)
