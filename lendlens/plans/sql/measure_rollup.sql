-- Take-up measures re-aggregated from the cube by offer month and product (rates as ratios of sums).
WITH offers AS (
    SELECT DISTINCT * FROM loan_offers
),
kept AS (
    SELECT *,
           CAST(timezone('UTC', created_at) AS DATE) AS cd,
           CAST(timezone('UTC', expires_at) AS DATE) AS ed
    FROM offers
    WHERE business_date BETWEEN DATE '2025-01-01' AND DATE '2026-01-05'
      AND (business_date = last_day(business_date) OR business_date = DATE '2026-01-05')
      AND offer_status = 'ENABLED'
      AND customer_id IS NOT NULL
      AND last_day(CAST(timezone('UTC', expires_at) AS DATE)) >= last_day(business_date)
      AND (agreement_agreed_at IS NULL
           OR last_day(CAST(timezone('UTC', agreement_agreed_at) AS DATE)) >= business_date)
),
ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY customer_id, business_date
                                 ORDER BY created_at DESC, updated_at DESC) AS rk
    FROM kept
),
snap AS (
    SELECT business_date, loan_offer_id, customer_id, product_code, risk_bracket,
           COALESCE(
               CASE WHEN TRY_CAST(trim(installment_initial_facility_limit) AS DOUBLE) > 0
                    THEN TRY_CAST(trim(installment_initial_facility_limit) AS DOUBLE) END,
               CASE WHEN TRY_CAST(trim(overdraft_initial_facility_limit) AS DOUBLE) > 0
                    THEN TRY_CAST(trim(overdraft_initial_facility_limit) AS DOUBLE) END) AS limit_offer,
           CASE WHEN (year(ed) - year(cd)) * 12 + month(ed) - month(cd) = 1 THEN cd
                ELSE CAST(ed - INTERVAL 1 MONTH AS DATE) END AS key_date,
           CASE WHEN last_day(cd) < business_date THEN 'carry over' ELSE 'new' END AS source
    FROM ranked
    WHERE rk = 1
),
ct_passed AS (
    SELECT DISTINCT customer_id, business_date FROM eligibility_lists
    WHERE list_name = 'CREDIT_TEST' AND waterfall_failure_step = '99. Passed Underwriting Waterfall'
),
eligible AS (
    SELECT * FROM eligibility_lists
    WHERE waterfall_failure_step = '99. Passed Underwriting Waterfall' AND flag_offer_upload = 'Yes'
),
list_rows AS (
    SELECT e.customer_id, CAST(date_trunc('month', e.business_date) AS DATE) AS m, e.business_date,
           1 AS rk, 'BAU' AS seg, e.category AS cat, e.ews_calibrated_scores_bin AS sbin, e.risk_group AS rg
    FROM eligible e
    WHERE e.list_name = 'BAU'
      AND NOT EXISTS (SELECT 1 FROM ct_passed c
                      WHERE c.customer_id = e.customer_id AND c.business_date = e.business_date)
    UNION ALL
    SELECT customer_id, CAST(date_trunc('month', business_date) AS DATE), business_date, 2, 'CT', category,
           ews_calibrated_scores_bin, risk_group
    FROM eligible WHERE list_name = 'CREDIT_TEST'
    UNION ALL
    SELECT customer_id, CAST(date_trunc('month', business_date) AS DATE), business_date, 3, 'Weekly', category,
           NULL, risk_group
    FROM eligible WHERE list_name = 'WEEKLY'
),
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, m
                                     ORDER BY rk, business_date DESC, cat NULLS LAST, sbin NULLS LAST,
                                              rg NULLS LAST) AS rn
        FROM list_rows) WHERE rn = 1
),
campaign AS (
    SELECT s.business_date, s.loan_offer_id,
           COALESCE(b0.seg, b1.seg, b2.seg, b3.seg,
                    CASE WHEN s.product_code = 'PAYLATER' THEN 'Open Market'
                         ELSE 'Employee and Partner Payroll' END) AS campaign_segment,
           COALESCE(b0.cat, b1.cat, b2.cat, b3.cat,
                    CASE WHEN s.product_code = 'PAYLATER' THEN 'Open Market'
                         ELSE 'Employee and Partner Payroll' END) AS campaign_category
    FROM snap s
    LEFT JOIN best b0 ON b0.customer_id = s.customer_id
         AND b0.m = CAST(date_trunc('month', s.business_date) AS DATE)
    LEFT JOIN best b1 ON b1.customer_id = s.customer_id
         AND b1.m = CAST(date_trunc('month', s.business_date) - INTERVAL 1 MONTH AS DATE)
    LEFT JOIN best b2 ON b2.customer_id = s.customer_id
         AND b2.m = CAST(date_trunc('month', s.business_date) + INTERVAL 1 MONTH AS DATE)
    LEFT JOIN best b3 ON b3.customer_id = s.customer_id
         AND b3.m = CAST(date_trunc('month', s.business_date) - INTERVAL 2 MONTH AS DATE)
),
vint AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_reference, business_date ORDER BY loaded_at DESC) AS rn
        FROM loan_vintage) WHERE rn = 1
),
orig AS (
    SELECT DISTINCT lfs_customer_id, facility_start_date
    FROM vint WHERE mob = 0 AND facility_start_date >= DATE '2025-01-01'
),
links AS (
    SELECT DISTINCT customer_id, id_number FROM bank_customers
    WHERE id_number IS NOT NULL AND customer_id IS NOT NULL
),
converted AS (
    SELECT DISTINCT s.business_date, s.loan_offer_id
    FROM snap s
    JOIN links a ON a.customer_id = s.customer_id
    JOIN links b ON b.id_number = a.id_number
    JOIN orig o ON o.lfs_customer_id = b.customer_id
    WHERE o.facility_start_date > s.key_date
      AND year(o.facility_start_date) = year(s.key_date)
      AND month(o.facility_start_date) = month(s.key_date)
),
detail AS (
    SELECT s.*, c.campaign_segment, c.campaign_category,
           CASE WHEN v.loan_offer_id IS NOT NULL THEN 1 ELSE 0 END AS flag_disburse,
           CASE WHEN s.limit_offer IS NULL THEN 'Unknown'
                WHEN s.limit_offer < 5000000 THEN '<5M'
                WHEN s.limit_offer <= 10000000 THEN '5-10M'
                WHEN s.limit_offer <= 20000000 THEN '10-20M'
                ELSE '>20M' END AS limit_tier
    FROM snap s
    JOIN campaign c USING (business_date, loan_offer_id)
    LEFT JOIN converted v USING (business_date, loan_offer_id)
    WHERE s.key_date >= DATE '2025-01-01' AND s.key_date < DATE '2026-01-01'
),
cube AS (
    SELECT strftime(key_date, '%Y-%m') AS offer_month, source, campaign_segment, campaign_category, product_code,
           risk_bracket, limit_tier,
           CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customers,
           sum(limit_offer) AS total_limit,
           CAST(count(DISTINCT CASE WHEN flag_disburse = 1 THEN customer_id END) AS BIGINT) AS customers_disbursed,
           COALESCE(sum(CASE WHEN flag_disburse = 1 THEN limit_offer END), 0.0) AS total_limit_disbursed,
           round(100.0 * count(DISTINCT CASE WHEN flag_disburse = 1 THEN customer_id END)
                 / count(DISTINCT customer_id), 2) AS take_up_rate_pct_by_customer,
           round(100.0 * COALESCE(sum(CASE WHEN flag_disburse = 1 THEN limit_offer END), 0.0)
                 / NULLIF(sum(limit_offer), 0), 2) AS take_up_rate_pct_by_limit
    FROM detail
    GROUP BY ALL
)
SELECT offer_month, product_code, CAST(sum(total_customers) AS BIGINT) AS customer_rows,
       CAST(sum(customers_disbursed) AS BIGINT) AS disbursed_rows, sum(total_limit) / 1e6 AS limit_mn,
       sum(total_limit_disbursed) / 1e6 AS disbursed_limit_mn,
       (sum(total_limit) - sum(total_limit_disbursed)) / 1e6 AS not_disbursed_limit_mn,
       round(100.0 * sum(customers_disbursed) / NULLIF(sum(total_customers), 0), 2) AS rate_by_customer,
       round(100.0 * sum(total_limit_disbursed) / NULLIF(sum(total_limit), 0), 2) AS rate_by_limit
FROM cube GROUP BY ALL
