-- Leases whose status detail is not excluded (NULL details drop).
SELECT lease_id, status_detail, lease_name, funder, product, status, draw, currency, closing_fx, industry, equipment_type, coupon, first_payment_date, term_months, closing_date FROM leases WHERE status_detail NOT IN ('RESTRUCTURED', 'SPECIAL CONDITIONS')
