-- Latest live metrics per lease with at least one live version.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY lease_id ORDER BY updated_at DESC, metric_id DESC) AS rn,
           COUNT(*) OVER (PARTITION BY lease_id) AS live_rows
    FROM lease_metrics WHERE deleted_at IS NULL
)
SELECT lease_id, ltv, irr, live_rows FROM ranked WHERE rn = 1
