-- MXN leases with a zero or missing closing rate.
SELECT lease_id, closing_fx, draw, closing_date FROM leases
WHERE currency = 'MXN' AND (closing_fx IS NULL OR closing_fx = 0)
