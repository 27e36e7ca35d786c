-- Live metrics versions.
SELECT lease_id, ltv, irr, deleted_at FROM lease_metrics WHERE deleted_at IS NULL
