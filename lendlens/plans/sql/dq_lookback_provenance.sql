-- Which lookback month supplied each snapshot offer's campaign segment, or the product fallback.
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
),
c AS (SELECT business_date, provenance, CAST(count(*) AS BIGINT) AS offers FROM seg GROUP BY ALL)
SELECT business_date, provenance, offers, 100.0 * offers / sum(offers) OVER (PARTITION BY business_date) AS pct FROM c
