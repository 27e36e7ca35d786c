-- Final state of the ingested feed: each payment once.
SELECT DISTINCT * FROM payments
