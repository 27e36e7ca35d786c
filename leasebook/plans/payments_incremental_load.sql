-- Final state after the month-end loads up to 2024-12-31: each payment once.
SELECT DISTINCT * FROM payments
WHERE recorded_at <= TIMESTAMPTZ '2024-12-31 23:59:59.999999+00'
