-- Live instalments with two or more valid invoices on both keys.
SELECT c.cashflow_id, c.lease_id, COUNT(*) AS valid_invoices,
       COUNT(*) FILTER (WHERE i.is_initial = 1) AS initial_invoices
FROM cashflows c
JOIN invoices i ON i.cashflow_id = c.cashflow_id AND i.lease_id = c.lease_id AND i.status_id IN (1, 3, 4)
WHERE c.sync_status = 'Active' AND c.is_initial = 0
GROUP BY c.cashflow_id, c.lease_id
HAVING COUNT(*) >= 2
