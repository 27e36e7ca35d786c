-- Leases with a listed status.
SELECT lease_id, status_detail, lease_name, funder, product, status, draw, currency, closing_fx, industry, equipment_type, coupon, first_payment_date, term_months, closing_date FROM leases WHERE status IN ('ACTIVE', 'BOOKED', 'CURRENT', 'TERMINATED')
