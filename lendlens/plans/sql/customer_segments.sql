-- Distinct customers at 2025-12-31 by system, status and normalised province.
SELECT customer_source, COALESCE(customer_status, 'UNKNOWN') AS status,
       CASE WHEN upper(trim(province)) IS NULL OR upper(trim(province)) = '' THEN 'UNKNOWN'
            ELSE upper(trim(province)) END AS province_norm,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM bank_customers WHERE business_date = DATE '2025-12-31'
GROUP BY ALL
