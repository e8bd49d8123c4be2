-- New active customers of June 2025 by system, partner and week (Monday), with shares.
WITH last_day_rows AS (
    SELECT * FROM bank_customers
    WHERE business_date = (SELECT max(business_date) FROM bank_customers
                           WHERE business_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30')
      AND customer_status = 'ACTIVE' AND customer_start_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
),
g AS (
    SELECT DISTINCT customer_id, customer_source, COALESCE(partner_name, 'None') AS partner_name,
           CAST(date_trunc('week', customer_start_date) AS DATE) AS week_start
    FROM last_day_rows
)
SELECT customer_source, partner_name, week_start, CAST(count(*) AS BIGINT) AS new_active,
       100.0 * count(*) / (SELECT count(DISTINCT customer_id) FROM g) AS share_pct
FROM g GROUP BY ALL
