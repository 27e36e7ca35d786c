-- Instalment ledger, written row by row: every payment row is joined, then
-- the fan-out is summed back to the 14-column ledger grain.
WITH live AS (
    SELECT * FROM cashflows WHERE sync_status = 'Active' AND is_initial = 0
),
matched AS (
    SELECT l.lease_id, l.lease_name, l.draw, c.period, c.interest, c.principal, c.instalment,
           CAST(CASE WHEN c.is_residual = 1 THEN 0 ELSE v.vat_kept END AS DECIMAL(18, 4)) AS scheduled_vat,
           l.currency, l.closing_fx, c.residual_value + c.buyout AS terminal_value,
           c.is_residual, i.is_initial AS invoice_is_initial, c.due_date,
           v.vat_kept, p.amount, p.amount_vat
    FROM leases l
    JOIN live c ON c.lease_id = l.lease_id
    LEFT JOIN instalment_vat v ON v.cashflow_id = c.cashflow_id AND v.lease_id = c.lease_id
    LEFT JOIN invoices i ON i.cashflow_id = c.cashflow_id AND i.lease_id = l.lease_id
                        AND i.status_id IN (1, 3, 4)
    LEFT JOIN payments p ON p.invoice_id = i.invoice_id AND p.status_id IN (1, 3)
                        AND p.payment_date <= DATE '2023-11-30'
)
SELECT lease_id, lease_name, draw, period, interest, principal, instalment, scheduled_vat,
       currency, closing_fx, terminal_value, is_residual, invoice_is_initial, due_date,
       CAST(SUM(CASE WHEN amount IS NULL THEN 0
                     WHEN invoice_is_initial = 1 THEN instalment
                     ELSE amount END) AS DECIMAL(38, 4)) AS paid_gross,
       CAST(SUM(CASE WHEN amount_vat IS NULL THEN 0
                     WHEN invoice_is_initial = 1 THEN instalment + vat_kept
                     ELSE amount_vat END) AS DECIMAL(38, 4)) AS paid_vat
FROM matched
GROUP BY lease_id, lease_name, draw, period, interest, principal, instalment, scheduled_vat,
         currency, closing_fx, terminal_value, is_residual, invoice_is_initial, due_date
