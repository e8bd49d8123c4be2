-- Rows and distinct customers at each stage of the offer take-up flow, with the change from the stage before.
WITH s AS (
    SELECT 1 AS stage_order, 'raw' AS stage, count(*) AS rows, count(DISTINCT customer_id) AS customers FROM loan_offers
    UNION ALL SELECT 2, 'snapshot', count(*), count(DISTINCT customer_id) FROM (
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
) a
    UNION ALL SELECT 3, 'demographics', count(*), count(DISTINCT customer_id) FROM (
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
          FROM snap s LEFT JOIN cust c USING (customer_id, business_date))
    SELECT business_date, loan_offer_id, customer_id, date_of_birth, age,
           CASE WHEN age IS NULL THEN 'Unknown' WHEN age <= 20 THEN '<21' WHEN age <= 25 THEN '21-25'
                WHEN age <= 30 THEN '26-30' WHEN age <= 35 THEN '31-35' WHEN age <= 40 THEN '36-40'
                WHEN age <= 45 THEN '41-45' WHEN age <= 50 THEN '46-50' ELSE '>50' END AS age_tier,
           customer_status, province
    FROM j
) b
    UNION ALL SELECT 4, 'campaign', count(*), count(DISTINCT customer_id) FROM (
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
    seg AS (
        SELECT s.business_date, s.loan_offer_id, s.customer_id, s.product_code,
               COALESCE(b0.seg, b1.seg, b2.seg, b3.seg) AS seg, COALESCE(b0.cat, b1.cat, b2.cat, b3.cat) AS cat,
               COALESCE(b0.sbin, b1.sbin, b2.sbin, b3.sbin) AS sbin, COALESCE(b0.rg, b1.rg, b2.rg, b3.rg) AS rg,
               CASE WHEN b0.seg IS NOT NULL THEN '0' WHEN b1.seg IS NOT NULL THEN '-1' WHEN b2.seg IS NOT NULL THEN '+1'
                    WHEN b3.seg IS NOT NULL THEN '-2' ELSE 'fallback' END AS provenance
        FROM snap s
        LEFT JOIN best b0 ON b0.customer_id = s.customer_id AND b0.m = CAST(date_trunc('month', s.business_date) AS DATE)
        LEFT JOIN best b1 ON b1.customer_id = s.customer_id AND b1.m = CAST(date_trunc('month', s.business_date) - INTERVAL 1 MONTH AS DATE)
        LEFT JOIN best b2 ON b2.customer_id = s.customer_id AND b2.m = CAST(date_trunc('month', s.business_date) + INTERVAL 1 MONTH AS DATE)
        LEFT JOIN best b3 ON b3.customer_id = s.customer_id AND b3.m = CAST(date_trunc('month', s.business_date) - INTERVAL 2 MONTH AS DATE)
    )
    SELECT business_date, loan_offer_id, customer_id,
           COALESCE(seg, CASE WHEN product_code = 'PAYLATER' THEN 'Open Market' ELSE 'Employee and Partner Payroll' END) AS campaign_segment,
           COALESCE(cat, CASE WHEN product_code = 'PAYLATER' THEN 'Open Market' ELSE 'Employee and Partner Payroll' END) AS campaign_category,
           sbin AS ews_calibrated_scores_bin, rg AS risk_group
    FROM seg
) c
    UNION ALL SELECT 5, 'takeup', count(*), count(DISTINCT customer_id) FROM (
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
    orig2 AS (SELECT lfs_customer_id, facility_start_date, max(plafond_facility) AS pf FROM vint
              WHERE mob = 0 AND facility_start_date >= DATE '2025-01-01' GROUP BY ALL),
    m AS (SELECT s.business_date, s.loan_offer_id, o.facility_start_date, o.pf
          FROM snap s JOIN links a ON a.customer_id = s.customer_id JOIN links b ON b.id_number = a.id_number
          JOIN orig2 o ON o.lfs_customer_id = b.customer_id
          WHERE o.facility_start_date > s.key_date AND year(o.facility_start_date) = year(s.key_date)
            AND month(o.facility_start_date) = month(s.key_date)),
    first_start AS (SELECT business_date, loan_offer_id, min(facility_start_date) AS fsd FROM m GROUP BY ALL),
    bp AS (SELECT m.business_date, m.loan_offer_id, max(m.pf) AS pf FROM m JOIN first_start b
           ON b.business_date = m.business_date AND b.loan_offer_id = m.loan_offer_id AND b.fsd = m.facility_start_date GROUP BY ALL)
    SELECT s.business_date, s.loan_offer_id, s.customer_id, s.key_date,
           CAST(CASE WHEN b.fsd IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS flag_disburse, b.fsd AS facility_start_date,
           bp.pf AS plafond_facility,
           CASE WHEN s.limit_offer IS NULL THEN 'Unknown' WHEN s.limit_offer < 5000000 THEN '<5M'
                WHEN s.limit_offer <= 10000000 THEN '5-10M' WHEN s.limit_offer <= 20000000 THEN '10-20M' ELSE '>20M' END AS limit_tier
    FROM snap s LEFT JOIN first_start b USING (business_date, loan_offer_id) LEFT JOIN bp USING (business_date, loan_offer_id)
) d
    UNION ALL SELECT 6, 'cube_detail', count(*), count(DISTINCT customer_id) FROM (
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
    orig2 AS (SELECT lfs_customer_id, facility_start_date, max(plafond_facility) AS pf FROM vint
              WHERE mob = 0 AND facility_start_date >= DATE '2025-01-01' GROUP BY ALL),
    m AS (SELECT s.business_date, s.loan_offer_id, o.facility_start_date, o.pf
          FROM snap s JOIN links a ON a.customer_id = s.customer_id JOIN links b ON b.id_number = a.id_number
          JOIN orig2 o ON o.lfs_customer_id = b.customer_id
          WHERE o.facility_start_date > s.key_date AND year(o.facility_start_date) = year(s.key_date)
            AND month(o.facility_start_date) = month(s.key_date)),
    first_start AS (SELECT business_date, loan_offer_id, min(facility_start_date) AS fsd FROM m GROUP BY ALL),
    bp AS (SELECT m.business_date, m.loan_offer_id, max(m.pf) AS pf FROM m JOIN first_start b
           ON b.business_date = m.business_date AND b.loan_offer_id = m.loan_offer_id AND b.fsd = m.facility_start_date GROUP BY ALL)
    SELECT s.business_date, s.loan_offer_id, s.customer_id, s.key_date,
           CAST(CASE WHEN b.fsd IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS flag_disburse, b.fsd AS facility_start_date,
           bp.pf AS plafond_facility,
           CASE WHEN s.limit_offer IS NULL THEN 'Unknown' WHEN s.limit_offer < 5000000 THEN '<5M'
                WHEN s.limit_offer <= 10000000 THEN '5-10M' WHEN s.limit_offer <= 20000000 THEN '10-20M' ELSE '>20M' END AS limit_tier
    FROM snap s LEFT JOIN first_start b USING (business_date, loan_offer_id) LEFT JOIN bp USING (business_date, loan_offer_id)
) e
              WHERE key_date >= DATE '2025-01-01' AND key_date < DATE '2026-01-01'
)
SELECT CAST(stage_order AS BIGINT) AS stage_order, stage, CAST(rows AS BIGINT) AS rows, CAST(customers AS BIGINT) AS customers,
       CAST(rows - lag(rows) OVER (ORDER BY stage_order) AS BIGINT) AS row_delta,
       CASE WHEN stage_order >= 3 THEN rows - lag(rows) OVER (ORDER BY stage_order) = 0 END AS conserved
FROM s
