-- A rerun for the lease ids divisible by 7 returns their report rows.
SELECT * FROM (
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
),
outstanding AS (
    SELECT lease_id, currency, closing_fx,
           CAST(ROUND(SUM(principal_due), 0) AS DECIMAL(38, 4)) AS principal_due,
           CAST(ROUND(SUM(vat_due), 0) AS DECIMAL(38, 4)) AS vat_due,
           CAST(ROUND(SUM(residual_due), 0) AS DECIMAL(38, 4)) AS residual_due,
           CAST(ROUND(SUM(principal_due) + SUM(vat_due) + SUM(residual_due), 0) AS DECIMAL(38, 4)) AS outstanding
    FROM dues
    GROUP BY lease_id, currency, closing_fx
),
contractual AS (
    SELECT c.lease_id,
           SUM(c.principal) + SUM(c.residual_value) + SUM(c.buyout) + SUM(v.vat_kept) AS contractual
    FROM cashflows c
    LEFT JOIN instalment_vat v ON v.cashflow_id = c.cashflow_id
    WHERE c.sync_status = 'Active' AND c.is_initial = 0
    GROUP BY c.lease_id
),
eligible AS (
    SELECT l.*, k.ltv, k.irr
    FROM leases l
    JOIN lease_metrics k ON k.lease_id = l.lease_id AND k.deleted_at IS NULL
    WHERE l.status IN ('ACTIVE', 'BOOKED', 'CURRENT', 'TERMINATED')
      AND l.status_detail NOT IN ('RESTRUCTURED', 'SPECIAL CONDITIONS')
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
       CASE WHEN currency = 'MXN'
            THEN CASE WHEN b_fx <> 0 THEN sign(a_draw) * ((200 * abs(a_draw) + b_fx) // (2 * b_fx)) / 100.0 END
            ELSE CAST(round(draw, 2) AS DOUBLE) END AS draw_usd,
       CASE WHEN currency = 'MXN'
            THEN sign(a_con) * ((200 * abs(a_con) + b_spot) // (2 * b_spot)) / 100.0
            ELSE CAST(round(contractual, 2) AS DOUBLE) END AS contractual_at_spot,
       CASE WHEN currency = 'MXN'
            THEN sign(a_out) * ((200 * abs(a_out) + b_spot) // (2 * b_spot)) / 100.0
            ELSE CAST(round(outstanding, 2) AS DOUBLE) END AS outstanding_at_spot,
       CASE WHEN currency = 'MXN'
            THEN CASE WHEN b_fx <> 0 THEN sign(a_con) * ((200 * abs(a_con) + b_fx) // (2 * b_fx)) / 100.0 END
            ELSE CAST(round(contractual, 2) AS DOUBLE) END AS contractual_at_closing,
       CASE WHEN currency = 'MXN'
            THEN CASE WHEN b_fx <> 0 THEN sign(a_out) * ((200 * abs(a_out) + b_fx) // (2 * b_fx)) / 100.0 END
            ELSE CAST(round(outstanding, 2) AS DOUBLE) END AS outstanding_at_closing,
       upper(currency) AS currency,
       CAST(CASE WHEN currency = 'USD' THEN 0 ELSE closing_fx END AS DECIMAL(10, 4)) AS reported_fx,
       industry, equipment_type, ltv, coupon, irr, first_payment_date, term_months,
       CAST(round(CASE WHEN m < 0 THEN 0 ELSE m END) AS DOUBLE) AS seasoning,
       CAST(round(CASE WHEN term_months - m < 0 THEN 0 ELSE term_months - m END) AS DOUBLE) AS remaining_life,
       closing_date
FROM scaled
) WHERE lease_id % 7 = 0
