-- Offending rows per table and rule, zero counts included.
SELECT 'leases' AS table_name, 'key_repeated' AS rule, CAST((SELECT COALESCE(SUM(n), 0) FROM (SELECT lease_id, COUNT(*) AS n FROM leases GROUP BY lease_id HAVING COUNT(*) > 1)) AS BIGINT) AS bad_rows,
       CAST((SELECT COUNT(*) FROM leases) AS BIGINT) AS table_rows
UNION ALL
SELECT 'leases' AS table_name, 'row_repeated' AS rule, CAST((SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT *, COUNT(*) AS n FROM leases GROUP BY ALL)) AS BIGINT) AS bad_rows,
       CAST((SELECT COUNT(*) FROM leases) AS BIGINT) AS table_rows
UNION ALL
SELECT 'lease_metrics' AS table_name, 'key_repeated' AS rule, CAST((SELECT COALESCE(SUM(n), 0) FROM (SELECT metric_id, COUNT(*) AS n FROM lease_metrics GROUP BY metric_id HAVING COUNT(*) > 1)) AS BIGINT) AS bad_rows,
       CAST((SELECT COUNT(*) FROM lease_metrics) AS BIGINT) AS table_rows
UNION ALL
SELECT 'lease_metrics' AS table_name, 'row_repeated' AS rule, CAST((SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT *, COUNT(*) AS n FROM lease_metrics GROUP BY ALL)) AS BIGINT) AS bad_rows,
       CAST((SELECT COUNT(*) FROM lease_metrics) AS BIGINT) AS table_rows
UNION ALL
SELECT 'cashflows' AS table_name, 'key_repeated' AS rule, CAST((SELECT COALESCE(SUM(n), 0) FROM (SELECT cashflow_id, COUNT(*) AS n FROM cashflows GROUP BY cashflow_id HAVING COUNT(*) > 1)) AS BIGINT) AS bad_rows,
       CAST((SELECT COUNT(*) FROM cashflows) AS BIGINT) AS table_rows
UNION ALL
SELECT 'cashflows' AS table_name, 'row_repeated' AS rule, CAST((SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT *, COUNT(*) AS n FROM cashflows GROUP BY ALL)) AS BIGINT) AS bad_rows,
       CAST((SELECT COUNT(*) FROM cashflows) AS BIGINT) AS table_rows
UNION ALL
SELECT 'instalment_vat' AS table_name, 'key_repeated' AS rule, CAST((SELECT COALESCE(SUM(n), 0) FROM (SELECT vat_id, COUNT(*) AS n FROM instalment_vat GROUP BY vat_id HAVING COUNT(*) > 1)) AS BIGINT) AS bad_rows,
       CAST((SELECT COUNT(*) FROM instalment_vat) AS BIGINT) AS table_rows
UNION ALL
SELECT 'instalment_vat' AS table_name, 'row_repeated' AS rule, CAST((SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT *, COUNT(*) AS n FROM instalment_vat GROUP BY ALL)) AS BIGINT) AS bad_rows,
       CAST((SELECT COUNT(*) FROM instalment_vat) AS BIGINT) AS table_rows
UNION ALL
SELECT 'invoices' AS table_name, 'key_repeated' AS rule, CAST((SELECT COALESCE(SUM(n), 0) FROM (SELECT invoice_id, COUNT(*) AS n FROM invoices GROUP BY invoice_id HAVING COUNT(*) > 1)) AS BIGINT) AS bad_rows,
       CAST((SELECT COUNT(*) FROM invoices) AS BIGINT) AS table_rows
UNION ALL
SELECT 'invoices' AS table_name, 'row_repeated' AS rule, CAST((SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT *, COUNT(*) AS n FROM invoices GROUP BY ALL)) AS BIGINT) AS bad_rows,
       CAST((SELECT COUNT(*) FROM invoices) AS BIGINT) AS table_rows
UNION ALL
SELECT 'payments' AS table_name, 'key_repeated' AS rule, CAST((SELECT COALESCE(SUM(n), 0) FROM (SELECT payment_id, COUNT(*) AS n FROM payments GROUP BY payment_id HAVING COUNT(*) > 1)) AS BIGINT) AS bad_rows,
       CAST((SELECT COUNT(*) FROM payments) AS BIGINT) AS table_rows
UNION ALL
SELECT 'payments' AS table_name, 'row_repeated' AS rule, CAST((SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT *, COUNT(*) AS n FROM payments GROUP BY ALL)) AS BIGINT) AS bad_rows,
       CAST((SELECT COUNT(*) FROM payments) AS BIGINT) AS table_rows
UNION ALL
SELECT 'lease_metrics' AS table_name, 'dangling_lease' AS rule, CAST((SELECT COUNT(*) FROM lease_metrics x WHERE NOT EXISTS (SELECT 1 FROM leases l WHERE l.lease_id = x.lease_id)) AS BIGINT) AS bad_rows,
       CAST((SELECT COUNT(*) FROM lease_metrics) AS BIGINT) AS table_rows
UNION ALL
SELECT 'cashflows' AS table_name, 'dangling_lease' AS rule, CAST((SELECT COUNT(*) FROM cashflows x WHERE NOT EXISTS (SELECT 1 FROM leases l WHERE l.lease_id = x.lease_id)) AS BIGINT) AS bad_rows,
       CAST((SELECT COUNT(*) FROM cashflows) AS BIGINT) AS table_rows
UNION ALL
SELECT 'instalment_vat' AS table_name, 'dangling_lease' AS rule, CAST((SELECT COUNT(*) FROM instalment_vat x WHERE NOT EXISTS (SELECT 1 FROM leases l WHERE l.lease_id = x.lease_id)) AS BIGINT) AS bad_rows,
       CAST((SELECT COUNT(*) FROM instalment_vat) AS BIGINT) AS table_rows
UNION ALL
SELECT 'invoices' AS table_name, 'dangling_lease' AS rule, CAST((SELECT COUNT(*) FROM invoices x WHERE NOT EXISTS (SELECT 1 FROM leases l WHERE l.lease_id = x.lease_id)) AS BIGINT) AS bad_rows,
       CAST((SELECT COUNT(*) FROM invoices) AS BIGINT) AS table_rows
UNION ALL
SELECT 'instalment_vat' AS table_name, 'dangling_cashflow' AS rule, CAST((SELECT COUNT(*) FROM instalment_vat x WHERE NOT EXISTS (SELECT 1 FROM cashflows c WHERE c.cashflow_id = x.cashflow_id)) AS BIGINT) AS bad_rows,
       CAST((SELECT COUNT(*) FROM instalment_vat) AS BIGINT) AS table_rows
UNION ALL
SELECT 'instalment_vat' AS table_name, 'lease_mismatch' AS rule, CAST((SELECT COUNT(*) FROM instalment_vat x JOIN cashflows c ON c.cashflow_id = x.cashflow_id WHERE x.lease_id IS DISTINCT FROM c.lease_id) AS BIGINT) AS bad_rows,
       CAST((SELECT COUNT(*) FROM instalment_vat) AS BIGINT) AS table_rows
UNION ALL
SELECT 'invoices' AS table_name, 'dangling_cashflow' AS rule, CAST((SELECT COUNT(*) FROM invoices x WHERE NOT EXISTS (SELECT 1 FROM cashflows c WHERE c.cashflow_id = x.cashflow_id)) AS BIGINT) AS bad_rows,
       CAST((SELECT COUNT(*) FROM invoices) AS BIGINT) AS table_rows
UNION ALL
SELECT 'invoices' AS table_name, 'lease_mismatch' AS rule, CAST((SELECT COUNT(*) FROM invoices x JOIN cashflows c ON c.cashflow_id = x.cashflow_id WHERE x.lease_id IS DISTINCT FROM c.lease_id) AS BIGINT) AS bad_rows,
       CAST((SELECT COUNT(*) FROM invoices) AS BIGINT) AS table_rows
UNION ALL
SELECT 'payments' AS table_name, 'dangling_invoice' AS rule, CAST((SELECT COUNT(*) FROM payments p WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.invoice_id = p.invoice_id)) AS BIGINT) AS bad_rows,
       CAST((SELECT COUNT(*) FROM payments) AS BIGINT) AS table_rows
UNION ALL
SELECT 'cashflows' AS table_name, 'bad_flag' AS rule, CAST((SELECT COUNT(*) FROM cashflows WHERE is_residual IS NULL OR is_residual NOT IN (0, 1) OR is_initial IS NULL OR is_initial NOT IN (0, 1)) AS BIGINT) AS bad_rows,
       CAST((SELECT COUNT(*) FROM cashflows) AS BIGINT) AS table_rows
UNION ALL
SELECT 'invoices' AS table_name, 'bad_flag' AS rule, CAST((SELECT COUNT(*) FROM invoices WHERE is_initial IS NULL OR is_initial NOT IN (0, 1)) AS BIGINT) AS bad_rows,
       CAST((SELECT COUNT(*) FROM invoices) AS BIGINT) AS table_rows
