-- Snapshot dates and products where the Unknown age tier exceeds 20% of offers.
WITH kept AS (
    SELECT DISTINCT * FROM loan_offers
    WHERE business_date BETWEEN DATE '2025-01-01' AND DATE '2026-01-05'
      AND (business_date = last_day(business_date) OR business_date = DATE '2026-01-05')
      AND offer_status = 'ENABLED' AND customer_id IS NOT NULL
      AND last_day(CAST(timezone('UTC', expires_at) AS DATE)) >= last_day(business_date)
      AND (agreement_agreed_at IS NULL
           OR last_day(CAST(timezone('UTC', agreement_agreed_at) AS DATE)) >= business_date)
),
ranked AS (
    SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS cd, CAST(timezone('UTC', expires_at) AS DATE) AS ed,
           dense_rank() OVER (PARTITION BY customer_id, business_date ORDER BY created_at DESC, updated_at DESC) AS rk
    FROM kept
),
snap AS (
    SELECT business_date, loan_offer_id, customer_id, product_code, risk_bracket, created_at, updated_at, expires_at,
           agreement_agreed_at,
           COALESCE(
               CASE WHEN TRY_CAST(trim(installment_initial_facility_limit) AS DOUBLE) > 0
                    THEN TRY_CAST(trim(installment_initial_facility_limit) AS DOUBLE) END,
               CASE WHEN TRY_CAST(trim(overdraft_initial_facility_limit) AS DOUBLE) > 0
                    THEN TRY_CAST(trim(overdraft_initial_facility_limit) AS DOUBLE) END) AS limit_offer,
           CASE WHEN (year(ed) - year(cd)) * 12 + month(ed) - month(cd) = 1 THEN cd
                ELSE CAST(ed - INTERVAL 1 MONTH AS DATE) END AS key_date,
           CASE WHEN last_day(cd) < business_date THEN 'carry over' ELSE 'new' END AS source
    FROM ranked WHERE rk = 1
),
cust AS (SELECT DISTINCT customer_id, business_date, date_of_birth, customer_status, province FROM bank_customers),
j AS (SELECT s.business_date, s.loan_offer_id, s.customer_id, c.date_of_birth, c.customer_status, c.province,
             CAST(2026 - year(c.date_of_birth) AS BIGINT) AS age
      FROM snap s LEFT JOIN cust c USING (customer_id, business_date)),
demo AS (
    SELECT business_date, loan_offer_id, customer_id, date_of_birth, age,
       CASE WHEN age IS NULL THEN 'Unknown' WHEN age <= 20 THEN '<21' WHEN age <= 25 THEN '21-25'
            WHEN age <= 30 THEN '26-30' WHEN age <= 35 THEN '31-35' WHEN age <= 40 THEN '36-40'
            WHEN age <= 45 THEN '41-45' WHEN age <= 50 THEN '46-50' ELSE '>50' END AS age_tier,
       customer_status, province
FROM j
),
p AS (SELECT d.business_date, s.product_code, d.age_tier FROM demo d JOIN snap s USING (business_date, loan_offer_id))
SELECT business_date, product_code, CAST(count(*) AS BIGINT) AS offers,
       CAST(count(*) FILTER (WHERE age_tier = 'Unknown') AS BIGINT) AS unknown,
       100.0 * count(*) FILTER (WHERE age_tier = 'Unknown') / count(*) AS unknown_pct,
       100.0 * count(*) FILTER (WHERE age_tier = 'Unknown') / count(*) > 20 AS breach
FROM p GROUP BY ALL
