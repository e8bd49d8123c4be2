-- Month-end and as-of snapshot of enabled offers, newest per customer and date with ties kept.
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
)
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
