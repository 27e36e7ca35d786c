-- Daily valid cash totals, each payment once, late rows left out.
WITH p AS (SELECT DISTINCT * FROM payments WHERE status_id IN (1, 3) AND payment_date IS NOT NULL)
SELECT payment_date, COUNT(*) AS payments, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38, 4)) AS amount,
       CAST(COALESCE(SUM(amount_vat), 0) AS DECIMAL(38, 4)) AS amount_vat
FROM p WHERE NOT (recorded_at >= timezone('UTC', CAST(payment_date + 31 AS TIMESTAMP)))
GROUP BY payment_date
