-- One alert per payment recorded 31 days or more after its payment date.
SELECT DISTINCT payment_id, invoice_id, payment_date, recorded_at,
       CAST(CAST(timezone('UTC', recorded_at) AS DATE) - payment_date AS INTEGER) AS lag_days
FROM payments WHERE payment_date IS NOT NULL AND recorded_at >= timezone('UTC', CAST(payment_date + 31 AS TIMESTAMP))
