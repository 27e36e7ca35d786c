-- Extract rows whose fields all parse, typed and renamed; identical rows once.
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
)
SELECT * FROM parsed
