-- Contractual totals per lease: live instalments with VAT matched on the
-- instalment id alone; plain sums, NULL when a component is NULL throughout.
SELECT c.lease_id,
       CAST(SUM(c.principal) + SUM(c.residual_value) + SUM(c.buyout) + SUM(v.vat_kept) AS DECIMAL(38, 4)) AS contractual,
       CAST(SUM(c.principal) + SUM(c.residual_value) + SUM(c.buyout) AS DECIMAL(38, 4)) AS contractual_ex_vat,
       CAST(SUM(v.vat_kept) AS DECIMAL(38, 4)) AS contractual_vat
FROM cashflows c
LEFT JOIN instalment_vat v ON v.cashflow_id = c.cashflow_id
WHERE c.sync_status = 'Active' AND c.is_initial = 0
GROUP BY c.lease_id
