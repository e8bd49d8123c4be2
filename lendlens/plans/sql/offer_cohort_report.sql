-- Per snapshot date: active, new, carry-over, agreed and disbursed customers.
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
vint AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY deal_reference, business_date ORDER BY loaded_at DESC) AS rn
                        FROM loan_vintage) WHERE rn = 1),
orig AS (SELECT DISTINCT lfs_customer_id, facility_start_date FROM vint WHERE mob = 0 AND facility_start_date >= DATE '2025-01-01'),
links AS (SELECT DISTINCT customer_id, id_number FROM bank_customers WHERE id_number IS NOT NULL AND customer_id IS NOT NULL),
conv AS (SELECT DISTINCT s.business_date, s.loan_offer_id FROM snap s
         JOIN links a ON a.customer_id = s.customer_id JOIN links b ON b.id_number = a.id_number
         JOIN orig o ON o.lfs_customer_id = b.customer_id
         WHERE o.facility_start_date > s.key_date AND date_trunc('month', o.facility_start_date) = date_trunc('month', s.key_date))
SELECT s.business_date, CAST(count(DISTINCT s.customer_id) AS BIGINT) AS active_customers,
       CAST(count(DISTINCT s.customer_id) FILTER (WHERE s.source = 'new') AS BIGINT) AS new_customers,
       CAST(count(DISTINCT s.customer_id) FILTER (WHERE s.source = 'carry over') AS BIGINT) AS carry_over_customers,
       CAST(count(DISTINCT s.customer_id) FILTER (WHERE date_trunc('month', timezone('UTC', s.agreement_agreed_at))
                                                 = date_trunc('month', s.business_date)) AS BIGINT) AS agreed_customers,
       CAST(count(DISTINCT s.customer_id) FILTER (WHERE c.loan_offer_id IS NOT NULL) AS BIGINT) AS disbursed_customers
FROM snap s LEFT JOIN conv c USING (business_date, loan_offer_id) GROUP BY 1
