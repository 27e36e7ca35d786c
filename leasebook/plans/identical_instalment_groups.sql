-- Per lease: groups of live instalments equal in every scheduled value (NULLs equal).
WITH g AS (
    SELECT lease_id, COUNT(*) AS n
    FROM cashflows WHERE sync_status = 'Active' AND is_initial = 0
    GROUP BY lease_id, period, interest, principal, instalment, residual_value, buyout, is_residual, due_date
    HAVING COUNT(*) >= 2
)
SELECT lease_id, COUNT(*) AS group_count, CAST(SUM(n) AS BIGINT) AS instalments FROM g GROUP BY lease_id
