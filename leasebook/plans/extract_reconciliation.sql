-- Every attribute where a parsed extract row and the lease book disagree.
WITH raw AS (
    SELECT NULLIF(idLeaseParameters, '') AS idLeaseParameters, NULLIF(status_detail, '') AS status_detail, NULLIF(LeaseName, '') AS LeaseName, NULLIF(funder, '') AS funder, NULLIF(Product, '') AS Product, NULLIF(status, '') AS status, NULLIF(DRAW, '') AS DRAW, NULLIF(Currency, '') AS Currency, NULLIF(FX, '') AS FX, NULLIF(Industry, '') AS Industry, NULLIF(EquipmentType, '') AS EquipmentType, NULLIF(Coupon, '') AS Coupon, NULLIF(FirstPaymentDate, '') AS FirstPaymentDate, NULLIF(Duration, '') AS Duration, NULLIF(ClosingDate, '') AS ClosingDate FROM lease_extract
),
typed AS (
    SELECT TRY_CAST(trim(idLeaseParameters) AS BIGINT) AS lease_id, status_detail,
           LeaseName AS lease_name, funder, Product AS product, status,
           TRY_CAST(trim(DRAW) AS DECIMAL(18, 4)) AS draw, Currency AS currency,
           TRY_CAST(trim(FX) AS DECIMAL(10, 4)) AS closing_fx, Industry AS industry,
           EquipmentType AS equipment_type, TRY_CAST(trim(Coupon) AS DECIMAL(9, 6)) AS coupon,
           CASE WHEN regexp_full_match(trim(FirstPaymentDate), '\d\d/\d\d/\d\d') THEN
                CAST(try_strptime(substr(trim(FirstPaymentDate), 1, 6) || '20' || substr(trim(FirstPaymentDate), 7, 2), '%d/%m/%Y') AS DATE) END AS first_payment_date,
           TRY_CAST(trim(Duration) AS INTEGER) AS term_months,
           CASE WHEN regexp_full_match(trim(ClosingDate), '\d\d/\d\d/\d\d') THEN
                CAST(try_strptime(substr(trim(ClosingDate), 1, 6) || '20' || substr(trim(ClosingDate), 7, 2), '%d/%m/%Y') AS DATE) END AS closing_date,
           idLeaseParameters AS s_id, DRAW AS s_draw, FX AS s_fx, Coupon AS s_coupon,
           FirstPaymentDate AS s_fpd, Duration AS s_term, ClosingDate AS s_close
    FROM raw
),
parsed AS (
    SELECT DISTINCT lease_id, status_detail, lease_name, funder, product, status, draw, currency,
           closing_fx, industry, equipment_type, coupon, first_payment_date, term_months, closing_date
    FROM typed
    WHERE (s_id IS NULL OR lease_id IS NOT NULL) AND (s_draw IS NULL OR draw IS NOT NULL)
      AND (s_fx IS NULL OR closing_fx IS NOT NULL) AND (s_coupon IS NULL OR coupon IS NOT NULL)
      AND (s_fpd IS NULL OR first_payment_date IS NOT NULL) AND (s_term IS NULL OR term_months IS NOT NULL)
      AND (s_close IS NULL OR closing_date IS NOT NULL)
),
diffs AS (
    SELECT x.lease_id, 'status_detail' AS column_name, CAST(x.status_detail AS VARCHAR) AS extract_value, CAST(b.status_detail AS VARCHAR) AS book_value
    FROM parsed x JOIN leases b ON b.lease_id = x.lease_id WHERE x.status_detail IS DISTINCT FROM b.status_detail
    UNION ALL
    SELECT x.lease_id, 'lease_name' AS column_name, CAST(x.lease_name AS VARCHAR) AS extract_value, CAST(b.lease_name AS VARCHAR) AS book_value
    FROM parsed x JOIN leases b ON b.lease_id = x.lease_id WHERE x.lease_name IS DISTINCT FROM b.lease_name
    UNION ALL
    SELECT x.lease_id, 'funder' AS column_name, CAST(x.funder AS VARCHAR) AS extract_value, CAST(b.funder AS VARCHAR) AS book_value
    FROM parsed x JOIN leases b ON b.lease_id = x.lease_id WHERE x.funder IS DISTINCT FROM b.funder
    UNION ALL
    SELECT x.lease_id, 'product' AS column_name, CAST(x.product AS VARCHAR) AS extract_value, CAST(b.product AS VARCHAR) AS book_value
    FROM parsed x JOIN leases b ON b.lease_id = x.lease_id WHERE x.product IS DISTINCT FROM b.product
    UNION ALL
    SELECT x.lease_id, 'status' AS column_name, CAST(x.status AS VARCHAR) AS extract_value, CAST(b.status AS VARCHAR) AS book_value
    FROM parsed x JOIN leases b ON b.lease_id = x.lease_id WHERE x.status IS DISTINCT FROM b.status
    UNION ALL
    SELECT x.lease_id, 'draw' AS column_name, CAST(x.draw AS VARCHAR) AS extract_value, CAST(b.draw AS VARCHAR) AS book_value
    FROM parsed x JOIN leases b ON b.lease_id = x.lease_id WHERE x.draw IS DISTINCT FROM b.draw
    UNION ALL
    SELECT x.lease_id, 'currency' AS column_name, CAST(x.currency AS VARCHAR) AS extract_value, CAST(b.currency AS VARCHAR) AS book_value
    FROM parsed x JOIN leases b ON b.lease_id = x.lease_id WHERE x.currency IS DISTINCT FROM b.currency
    UNION ALL
    SELECT x.lease_id, 'closing_fx' AS column_name, CAST(x.closing_fx AS VARCHAR) AS extract_value, CAST(b.closing_fx AS VARCHAR) AS book_value
    FROM parsed x JOIN leases b ON b.lease_id = x.lease_id WHERE x.closing_fx IS DISTINCT FROM b.closing_fx
    UNION ALL
    SELECT x.lease_id, 'industry' AS column_name, CAST(x.industry AS VARCHAR) AS extract_value, CAST(b.industry AS VARCHAR) AS book_value
    FROM parsed x JOIN leases b ON b.lease_id = x.lease_id WHERE x.industry IS DISTINCT FROM b.industry
    UNION ALL
    SELECT x.lease_id, 'equipment_type' AS column_name, CAST(x.equipment_type AS VARCHAR) AS extract_value, CAST(b.equipment_type AS VARCHAR) AS book_value
    FROM parsed x JOIN leases b ON b.lease_id = x.lease_id WHERE x.equipment_type IS DISTINCT FROM b.equipment_type
    UNION ALL
    SELECT x.lease_id, 'coupon' AS column_name, CAST(x.coupon AS VARCHAR) AS extract_value, CAST(b.coupon AS VARCHAR) AS book_value
    FROM parsed x JOIN leases b ON b.lease_id = x.lease_id WHERE x.coupon IS DISTINCT FROM b.coupon
    UNION ALL
    SELECT x.lease_id, 'first_payment_date' AS column_name, strftime(x.first_payment_date, '%Y-%m-%d') AS extract_value, strftime(b.first_payment_date, '%Y-%m-%d') AS book_value
    FROM parsed x JOIN leases b ON b.lease_id = x.lease_id WHERE x.first_payment_date IS DISTINCT FROM b.first_payment_date
    UNION ALL
    SELECT x.lease_id, 'term_months' AS column_name, CAST(x.term_months AS VARCHAR) AS extract_value, CAST(b.term_months AS VARCHAR) AS book_value
    FROM parsed x JOIN leases b ON b.lease_id = x.lease_id WHERE x.term_months IS DISTINCT FROM b.term_months
    UNION ALL
    SELECT x.lease_id, 'closing_date' AS column_name, strftime(x.closing_date, '%Y-%m-%d') AS extract_value, strftime(b.closing_date, '%Y-%m-%d') AS book_value
    FROM parsed x JOIN leases b ON b.lease_id = x.lease_id WHERE x.closing_date IS DISTINCT FROM b.closing_date
)
SELECT * FROM diffs
UNION ALL
SELECT DISTINCT lease_id, 'missing_in_book', NULL, NULL FROM parsed
WHERE lease_id NOT IN (SELECT lease_id FROM leases)
