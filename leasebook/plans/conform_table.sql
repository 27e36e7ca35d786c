-- The instalment table cut to its manifest columns.
SELECT cashflow_id, lease_id, period, interest, principal, instalment, residual_value, buyout, is_residual, sync_status, is_initial, due_date FROM cashflows
