-- Eligible take-up base: people holding a facility their offer did not win are dropped for that month.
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
links AS (SELECT DISTINCT customer_id, id_number FROM bank_customers WHERE id_number IS NOT NULL AND customer_id IS NOT NULL),
o AS (SELECT * FROM (
        SELECT s.business_date, l.id_number, s.customer_id, s.loan_offer_id, s.created_at, s.expires_at,
               row_number() OVER (PARTITION BY s.business_date, l.id_number, s.customer_id
                                  ORDER BY s.created_at DESC, s.expires_at DESC, s.loan_offer_id) AS r
        FROM snap s JOIN links l USING (customer_id) WHERE s.business_date = last_day(s.business_date)) WHERE r = 1),
f AS (SELECT DISTINCT x.business_date, l.id_number, x.facility_reference, x.start_date
      FROM (SELECT DISTINCT business_date, cif, facility_reference, start_date FROM loan_facilities) x
      JOIN links l ON l.customer_id = x.cif),
m AS (SELECT o.business_date, o.id_number, o.customer_id,
             bool_or(f.start_date BETWEEN CAST(timezone('UTC', o.created_at) AS DATE) AND CAST(timezone('UTC', o.expires_at) AS DATE)) AS took,
             arg_min(f.facility_reference, (-epoch(f.start_date), f.facility_reference))
               FILTER (WHERE f.start_date BETWEEN CAST(timezone('UTC', o.created_at) AS DATE)
                                              AND CAST(timezone('UTC', o.expires_at) AS DATE)) AS ref
      FROM o JOIN f USING (business_date, id_number) GROUP BY ALL),
win AS (
    SELECT o.business_date, o.id_number, o.customer_id, o.loan_offer_id, o.created_at, o.expires_at,
           CAST(CASE WHEN m.customer_id IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS flag_has_facility,
           CAST(CASE WHEN m.took THEN 1 ELSE 0 END AS BIGINT) AS flag_takeup, m.ref AS facility_reference
    FROM o LEFT JOIN m USING (business_date, id_number, customer_id)
),
bad AS (SELECT DISTINCT business_date, id_number FROM win WHERE flag_has_facility = 1 AND flag_takeup = 0),
eligible AS (SELECT w.* FROM win w ANTI JOIN bad b USING (business_date, id_number))
SELECT business_date, id_number, customer_id, loan_offer_id, created_at, expires_at, flag_has_facility, flag_takeup
FROM eligible
QUALIFY row_number() OVER (PARTITION BY business_date, id_number ORDER BY created_at DESC, expires_at DESC, customer_id) = 1
