-- Corrected report: normalised currency codes, NULL details kept, the ledger's VAT rule
-- in the contractual totals, corrected balances; conversion as in the historical report.
WITH live AS (
    SELECT c.* FROM cashflows c
    WHERE c.sync_status = 'Active' AND c.is_initial = 0
      AND c.lease_id IN (SELECT lease_id FROM leases)
),
vat AS (
    SELECT cashflow_id, lease_id, SUM(vat_kept) AS vat_kept FROM instalment_vat GROUP BY 1, 2
),
inv AS (SELECT * FROM invoices WHERE status_id IN (1, 3, 4)),
pay AS (SELECT * FROM payments WHERE status_id IN (1, 3) AND payment_date <= DATE '2023-11-30'),
flags AS (
    SELECT cashflow_id, lease_id, MAX(CASE WHEN is_initial = 1 THEN 1 ELSE 0 END) AS initial
    FROM inv GROUP BY 1, 2
),
cash AS (
    SELECT i.cashflow_id, i.lease_id, COUNT(*) AS n,
           SUM(COALESCE(p.amount, 0)) AS g, SUM(COALESCE(p.amount_vat, 0)) AS v
    FROM inv i JOIN pay p ON p.invoice_id = i.invoice_id GROUP BY 1, 2
),
ledger AS (
    SELECT c.cashflow_id, c.lease_id, l.lease_name, l.draw, c.period, c.interest, c.principal,
           c.instalment,
           CAST(CASE WHEN c.is_residual = 1 THEN 0 ELSE v.vat_kept END AS DECIMAL(18, 4)) AS scheduled_vat,
           l.currency, l.closing_fx, c.residual_value + c.buyout AS terminal_value, c.is_residual,
           f.initial AS invoice_is_initial, c.due_date,
           CAST(CASE WHEN f.initial = 1 AND COALESCE(k.n, 0) > 0
                     THEN c.instalment + CASE WHEN c.is_residual = 1 THEN 0 ELSE v.vat_kept END
                     ELSE COALESCE(k.g, 0) END AS DECIMAL(38, 4)) AS paid_gross,
           CAST(CASE WHEN f.initial = 1 AND COALESCE(k.n, 0) > 0
                     THEN CASE WHEN c.is_residual = 1 THEN 0 ELSE v.vat_kept END
                     ELSE COALESCE(k.v, 0) END AS DECIMAL(38, 4)) AS paid_vat
    FROM live c
    JOIN leases l ON l.lease_id = c.lease_id
    LEFT JOIN vat v ON v.cashflow_id = c.cashflow_id AND v.lease_id = c.lease_id
    LEFT JOIN flags f ON f.cashflow_id = c.cashflow_id AND f.lease_id = c.lease_id
    LEFT JOIN cash k ON k.cashflow_id = c.cashflow_id AND k.lease_id = c.lease_id
),
z AS (
    SELECT lease_id, currency, closing_fx,
           COALESCE(paid_gross, 0) AS g, COALESCE(paid_vat, 0) AS v, COALESCE(interest, 0) AS i,
           COALESCE(principal, 0) AS p, COALESCE(scheduled_vat, 0) AS t,
           COALESCE(terminal_value, 0) AS r, COALESCE(is_residual, 0) = 1 AS residual_row
    FROM ledger
),
steps AS (
    SELECT *, GREATEST(g - v - i, 0) AS r1 FROM z
),
dues AS (
    SELECT lease_id, currency, closing_fx,
           CASE WHEN residual_row THEN p ELSE GREATEST(p - r1, 0) END AS principal_due,
           GREATEST(t - GREATEST(v, 0), 0) AS vat_due,
           GREATEST(r - CASE WHEN residual_row THEN r1 ELSE GREATEST(r1 - p, 0) END, 0) AS residual_due
    FROM steps
),
outstanding AS (
    SELECT lease_id, currency, closing_fx,
           CAST(ROUND(SUM(principal_due), 0) AS DECIMAL(38, 4)) AS principal_due,
           CAST(ROUND(SUM(vat_due), 0) AS DECIMAL(38, 4)) AS vat_due,
           CAST(ROUND(SUM(residual_due), 0) AS DECIMAL(38, 4)) AS residual_due,
           CAST(ROUND(SUM(principal_due) + SUM(vat_due) + SUM(residual_due), 0) AS DECIMAL(38, 4)) AS outstanding
    FROM dues GROUP BY lease_id, currency, closing_fx
),
contractual AS (
    SELECT c.lease_id,
           SUM(COALESCE(c.principal, 0) + COALESCE(c.residual_value, 0) + COALESCE(c.buyout, 0))
           + SUM(COALESCE(CASE WHEN c.is_residual = 1 THEN 0 ELSE v.vat_kept END, 0)) AS contractual
    FROM cashflows c
    LEFT JOIN vat v ON v.cashflow_id = c.cashflow_id AND v.lease_id = c.lease_id
    WHERE c.sync_status = 'Active' AND c.is_initial = 0
    GROUP BY c.lease_id
),
eligible AS (
    SELECT l.*, k.ltv, k.irr, upper(trim(l.currency)) AS code
    FROM leases l
    JOIN lease_metrics k ON k.lease_id = l.lease_id AND k.deleted_at IS NULL
    WHERE l.status IN ('ACTIVE', 'BOOKED', 'CURRENT', 'TERMINATED')
      AND (l.status_detail IS NULL OR l.status_detail NOT IN ('RESTRUCTURED', 'SPECIAL CONDITIONS'))
      AND l.closing_date BETWEEN DATE '2017-12-31' AND DATE '2023-11-30'
),
scaled AS (
    SELECT e.*, d.contractual, o.outstanding,
           CAST(e.draw * 10000 AS HUGEINT) AS a_draw,
           CAST(d.contractual * 10000 AS HUGEINT) AS a_con,
           CAST(o.outstanding * 10000 AS HUGEINT) AS a_out,
           CAST(e.closing_fx * 10000 AS HUGEINT) AS b_fx,
           CAST(172333 AS HUGEINT) AS b_spot,
           12 * (year(DATE '2023-11-30') - year(e.first_payment_date))
             + month(DATE '2023-11-30') - month(e.first_payment_date)
             + CASE WHEN e.first_payment_date = last_day(e.first_payment_date)
                     AND DATE '2023-11-30' = last_day(DATE '2023-11-30') THEN 0
                    ELSE (day(DATE '2023-11-30') - day(e.first_payment_date)) / 31.0 END AS m
    FROM eligible e
    JOIN contractual d ON d.lease_id = e.lease_id
    LEFT JOIN outstanding o ON o.lease_id = e.lease_id
)
SELECT lease_id, funder, upper(lease_name) AS lease_name, product, status,
       CASE WHEN code = 'MXN' THEN CASE WHEN b_fx <> 0 THEN sign(a_draw) * ((200 * abs(a_draw) + b_fx) // (2 * b_fx)) / 100.0 END
            WHEN code = 'USD' THEN CAST(round(draw, 2) AS DOUBLE) END AS draw_usd,
       CASE WHEN code = 'MXN' THEN sign(a_con) * ((200 * abs(a_con) + b_spot) // (2 * b_spot)) / 100.0
            WHEN code = 'USD' THEN CAST(round(contractual, 2) AS DOUBLE) END AS contractual_at_spot,
       CASE WHEN code = 'MXN' THEN sign(a_out) * ((200 * abs(a_out) + b_spot) // (2 * b_spot)) / 100.0
            WHEN code = 'USD' THEN CAST(round(outstanding, 2) AS DOUBLE) END AS outstanding_at_spot,
       CASE WHEN code = 'MXN' THEN CASE WHEN b_fx <> 0 THEN sign(a_con) * ((200 * abs(a_con) + b_fx) // (2 * b_fx)) / 100.0 END
            WHEN code = 'USD' THEN CAST(round(contractual, 2) AS DOUBLE) END AS contractual_at_closing,
       CASE WHEN code = 'MXN' THEN CASE WHEN b_fx <> 0 THEN sign(a_out) * ((200 * abs(a_out) + b_fx) // (2 * b_fx)) / 100.0 END
            WHEN code = 'USD' THEN CAST(round(outstanding, 2) AS DOUBLE) END AS outstanding_at_closing,
       code AS currency,
       CAST(CASE WHEN code = 'USD' THEN 0 ELSE closing_fx END AS DECIMAL(10, 4)) AS reported_fx,
       industry, equipment_type, ltv, coupon, irr, first_payment_date, term_months,
       CAST(round(CASE WHEN m < 0 THEN 0 ELSE m END) AS DOUBLE) AS seasoning,
       CAST(round(CASE WHEN term_months - m < 0 THEN 0 ELSE term_months - m END) AS DOUBLE) AS remaining_life,
       closing_date
FROM scaled
