-- First eligibility rule each lease fails, counted per rule.
WITH m AS (SELECT DISTINCT lease_id FROM lease_metrics WHERE deleted_at IS NULL),
c AS (SELECT DISTINCT lease_id FROM cashflows WHERE sync_status = 'Active' AND is_initial = 0)
SELECT CASE
         WHEN l.status IS NULL OR l.status NOT IN ('ACTIVE', 'BOOKED', 'CURRENT', 'TERMINATED') THEN 'status'
         WHEN l.status_detail IS NULL OR l.status_detail IN ('RESTRUCTURED', 'SPECIAL CONDITIONS') THEN 'status_detail'
         WHEN l.closing_date IS NULL OR l.closing_date < DATE '2017-12-31' OR l.closing_date > DATE '2023-11-30' THEN 'closing_window'
         WHEN m.lease_id IS NULL THEN 'no_live_metrics'
         WHEN c.lease_id IS NULL THEN 'no_live_instalments'
         ELSE 'eligible' END AS reason,
       COUNT(*) AS leases
FROM leases l
LEFT JOIN m ON m.lease_id = l.lease_id
LEFT JOIN c ON c.lease_id = l.lease_id
GROUP BY 1
