-- Valid cash by channel (first word of the bank reference) and payment year, each payment once.
WITH p AS (SELECT DISTINCT * FROM payments WHERE status_id IN (1, 3)),
w AS (
    SELECT *, regexp_split_to_array(regexp_replace(bank_reference, '^\s+', ''), '\s+')[1] AS word FROM p
)
SELECT CASE WHEN word <> '' THEN upper(word) END AS channel, year(payment_date) AS payment_year,
       COUNT(*) AS payments, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38, 4)) AS amount
FROM w GROUP BY 1, 2
