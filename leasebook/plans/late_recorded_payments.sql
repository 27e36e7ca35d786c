-- Payments dated by the cut-off and recorded from the next day on (UTC).
SELECT DISTINCT payment_id, invoice_id, payment_date, recorded_at,
       CAST(CAST(timezone('UTC', recorded_at) AS DATE) - payment_date AS INTEGER) AS lag_days,
       amount, status_id
FROM payments
WHERE payment_date <= DATE '2023-11-30' AND recorded_at >= TIMESTAMPTZ '2023-12-01 00:00:00+00'
