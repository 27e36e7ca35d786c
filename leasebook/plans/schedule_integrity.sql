-- Per lease: live ordinary rows not adding up, missing and repeated periods, NULL amounts.
WITH live AS (SELECT * FROM cashflows WHERE sync_status = 'Active' AND is_initial = 0),
sums AS (
    SELECT lease_id,
           COUNT(*) FILTER (WHERE is_residual = 0 AND interest IS NOT NULL
                            AND instalment <> interest + principal) AS bad_sum,
           COUNT(*) FILTER (WHERE interest IS NULL OR residual_value IS NULL OR buyout IS NULL) AS null_amounts
    FROM live GROUP BY lease_id
),
periods AS (
    SELECT lease_id, MAX(period) AS top,
           COUNT(DISTINCT period) FILTER (WHERE period >= 1) AS present,
           COUNT(*) - COUNT(DISTINCT period) AS repeated
    FROM live WHERE is_residual = 0 GROUP BY lease_id
),
counts AS (
    SELECT s.lease_id, s.bad_sum,
           CASE WHEN p.top >= 1 THEN p.top - p.present ELSE 0 END AS missing_periods,
           COALESCE(p.repeated, 0) AS repeated_periods, s.null_amounts
    FROM sums s LEFT JOIN periods p ON p.lease_id = s.lease_id
)
SELECT lease_id, CAST(bad_sum AS BIGINT) AS bad_sum, CAST(missing_periods AS BIGINT) AS missing_periods,
       CAST(repeated_periods AS BIGINT) AS repeated_periods, CAST(null_amounts AS BIGINT) AS null_amounts
FROM counts
WHERE bad_sum > 0 OR missing_periods > 0 OR repeated_periods > 0 OR null_amounts > 0
