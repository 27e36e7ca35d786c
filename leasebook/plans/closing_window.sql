-- Leases closed from the floor to the cut-off.
SELECT lease_id, status_detail, lease_name, funder, product, status, draw, currency, closing_fx, industry, equipment_type, coupon, first_payment_date, term_months, closing_date FROM leases WHERE closing_date BETWEEN DATE '2017-12-31' AND DATE '2023-11-30'
