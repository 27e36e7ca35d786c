-- Leases whose currency is not exactly MXN or USD.
SELECT lease_id, currency, upper(trim(currency)) AS normalised,
       COALESCE(upper(trim(currency)) = 'MXN', false) AS converts_as_mxn
FROM leases
WHERE currency IS NULL OR currency NOT IN ('MXN', 'USD')
