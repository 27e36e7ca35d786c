-- Metrics versions in force at the end of 2023-11-30 UTC.
SELECT metric_id, lease_id, ltv, irr, updated_at FROM lease_metrics
WHERE updated_at <= TIMESTAMPTZ '2023-11-30 23:59:59.999999+00'
  AND (deleted_at IS NULL OR deleted_at > TIMESTAMPTZ '2023-11-30 23:59:59.999999+00')
