-- Live metrics per lease of the book: version counts and the latest live values.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY lease_id ORDER BY updated_at DESC, metric_id DESC) AS rn
    FROM lease_metrics WHERE deleted_at IS NULL
),
counts AS (
    SELECT lease_id, COUNT(*) FILTER (WHERE deleted_at IS NULL) AS live_rows,
           COUNT(*) FILTER (WHERE deleted_at IS NOT NULL) AS deleted_rows
    FROM lease_metrics GROUP BY lease_id
)
SELECT l.lease_id, COALESCE(c.live_rows, 0) AS live_rows, COALESCE(c.deleted_rows, 0) AS deleted_rows,
       r.ltv, r.irr
FROM leases l
LEFT JOIN counts c ON c.lease_id = l.lease_id
LEFT JOIN ranked r ON r.lease_id = l.lease_id AND r.rn = 1
