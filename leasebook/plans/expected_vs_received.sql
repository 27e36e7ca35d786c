-- Cash the live schedules expected per month and currency against cash received for them.
WITH live AS (
    SELECT c.* FROM cashflows c
    WHERE c.sync_status = 'Active' AND c.is_initial = 0
      AND c.lease_id IN (SELECT lease_id FROM leases)
),
vat AS (
    SELECT cashflow_id, lease_id, SUM(vat_kept) AS vat_kept FROM instalment_vat GROUP BY 1, 2
),
inv AS (SELECT * FROM invoices WHERE status_id IN (1, 3, 4)),
pay AS (SELECT * FROM payments WHERE status_id IN (1, 3)),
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
settled AS (
    SELECT *, CASE WHEN is_residual = 1 THEN COALESCE(terminal_value, 0)
                   ELSE COALESCE(interest, 0) + COALESCE(principal, 0) END AS s
    FROM ledger
),
expected AS (
    SELECT date_trunc('month', due_date)::DATE AS month_start, currency, SUM(s) AS expected
    FROM settled GROUP BY 1, 2
),
dp AS (
    SELECT DISTINCT * FROM payments
    WHERE status_id IN (1, 3) AND amount IS NOT NULL AND amount_vat IS NOT NULL AND payment_date IS NOT NULL
),
received AS (
    SELECT date_trunc('month', p.payment_date)::DATE AS month_start, x.currency,
           SUM(p.amount - p.amount_vat) AS received
    FROM dp p
    JOIN invoices i ON i.invoice_id = p.invoice_id AND i.status_id IN (1, 3, 4)
    JOIN settled x ON x.cashflow_id = i.cashflow_id AND x.lease_id = i.lease_id
    GROUP BY 1, 2
)
SELECT COALESCE(e.month_start, r.month_start) AS month_start, COALESCE(e.currency, r.currency) AS currency,
       CAST(COALESCE(e.expected, 0) AS DECIMAL(38, 4)) AS expected,
       CAST(COALESCE(r.received, 0) AS DECIMAL(38, 4)) AS received
FROM expected e FULL JOIN received r
  ON e.month_start IS NOT DISTINCT FROM r.month_start AND e.currency IS NOT DISTINCT FROM r.currency
