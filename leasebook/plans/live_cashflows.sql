-- Instalments of the current schedule, initial rent excluded.
SELECT cashflow_id, lease_id, period, interest, principal, instalment, residual_value, buyout, is_residual, sync_status, is_initial, due_date FROM cashflows WHERE sync_status = 'Active' AND is_initial = 0
