-- Outstanding balance per lease: each ledger row's dues by the historical
-- CASE rules, summed per lease and rounded half away from zero to units.
WITH live AS (
    SELECT * FROM cashflows WHERE sync_status = 'Active' AND is_initial = 0
),
matched AS (
    SELECT l.lease_id, l.lease_name, l.draw, c.period, c.interest, c.principal, c.instalment,
           CASE WHEN c.is_residual = 1 THEN 0 ELSE v.vat_kept END AS scheduled_vat,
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
),
ledger AS (
    SELECT lease_id, currency, closing_fx, interest AS i, principal AS p, scheduled_vat AS t,
           terminal_value AS r, is_residual,
           SUM(CASE WHEN amount IS NULL THEN 0 WHEN invoice_is_initial = 1 THEN instalment
                    ELSE amount END) AS g,
           SUM(CASE WHEN amount_vat IS NULL THEN 0 WHEN invoice_is_initial = 1
                    THEN instalment + vat_kept ELSE amount_vat END) AS v
    FROM matched
    GROUP BY lease_id, lease_name, draw, period, interest, principal, instalment, scheduled_vat,
             currency, closing_fx, terminal_value, is_residual, invoice_is_initial, due_date
),
dues AS (
    SELECT lease_id, currency, closing_fx,
           CASE WHEN g - v > 0 THEN CASE WHEN g - v - i < 0 THEN p
                                         ELSE p - CASE WHEN is_residual = 0 THEN g - v - i ELSE 0 END END
                ELSE p END AS principal_due,
           CASE WHEN v > 0 THEN CASE WHEN v >= t THEN 0 ELSE t - v END ELSE t END AS vat_due,
           CASE WHEN g - v > 0 THEN CASE WHEN g - v >= r THEN 0 ELSE r - g - v END ELSE r END AS residual_due
    FROM ledger
)
SELECT lease_id, currency, closing_fx,
       CAST(ROUND(SUM(principal_due), 0) AS DECIMAL(38, 4)) AS principal_due,
       CAST(ROUND(SUM(vat_due), 0) AS DECIMAL(38, 4)) AS vat_due,
       CAST(ROUND(SUM(residual_due), 0) AS DECIMAL(38, 4)) AS residual_due
FROM dues
GROUP BY lease_id, currency, closing_fx
