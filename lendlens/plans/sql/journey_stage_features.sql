-- Per current offer: events and latest time per journey stage inside its window, and day gaps to agreement.
WITH cur AS (
    SELECT * EXCLUDE (rn, is_deleted) FROM (
        SELECT loan_offer_id, customer_id, offer_status, product_code, risk_bracket, created_at, updated_at, expires_at,
               agreement_agreed_at, event_time, business_date AS last_seen_date, is_deleted,
               row_number() OVER (PARTITION BY loan_offer_id ORDER BY event_time DESC, business_date DESC) AS rn
        FROM (SELECT DISTINCT * FROM loan_offers))
    WHERE rn = 1 AND NOT COALESCE(is_deleted, false)
),
ev AS (
    SELECT DISTINCT c.loan_offer_id, e.*
    FROM app_events e JOIN cur c ON c.customer_id = e.customer_id
    WHERE e.event_time BETWEEN c.created_at AND COALESCE(c.agreement_agreed_at, c.expires_at)
),
st AS (
    SELECT loan_offer_id, event_time,
           CASE event_name WHEN 'Loan Banner Viewed' THEN 'entry' WHEN 'Loan Offer Viewed' THEN 'loan_hub'
                WHEN 'Limit Simulation Used' THEN 'landing' WHEN 'Loan Form Started' THEN 'drawdown'
                WHEN 'Loan Confirmation Viewed' THEN 'confirmation' WHEN 'KYC Selfie Submitted' THEN 'pii'
                WHEN 'Loan Agreement Viewed' THEN 'agreement' WHEN 'Loan Agreement Signed' THEN 'agreement'
                ELSE 'other' END AS s
    FROM ev
),
agg AS (
    SELECT loan_offer_id,
           count(*) FILTER (WHERE s = 'entry') AS n1, max(event_time) FILTER (WHERE s = 'entry') AS t1,
           count(*) FILTER (WHERE s = 'loan_hub') AS n2, max(event_time) FILTER (WHERE s = 'loan_hub') AS t2,
           count(*) FILTER (WHERE s = 'landing') AS n3, max(event_time) FILTER (WHERE s = 'landing') AS t3,
           count(*) FILTER (WHERE s = 'drawdown') AS n4, max(event_time) FILTER (WHERE s = 'drawdown') AS t4,
           count(*) FILTER (WHERE s = 'confirmation') AS n5, max(event_time) FILTER (WHERE s = 'confirmation') AS t5,
           count(*) FILTER (WHERE s = 'pii') AS n6, max(event_time) FILTER (WHERE s = 'pii') AS t6,
           count(*) FILTER (WHERE s = 'agreement') AS n7, max(event_time) FILTER (WHERE s = 'agreement') AS t7
    FROM st GROUP BY 1
),
j AS (SELECT c.loan_offer_id, c.customer_id, c.created_at, c.agreement_agreed_at,
             CAST(timezone('UTC', c.agreement_agreed_at) AS DATE) AS ad, a.* EXCLUDE (loan_offer_id)
      FROM cur c LEFT JOIN agg a USING (loan_offer_id))
SELECT loan_offer_id, customer_id, created_at, agreement_agreed_at,
       CAST(COALESCE(n1, 0) AS BIGINT) AS total_entry, CAST(COALESCE(n2, 0) AS BIGINT) AS total_loan_hub,
       CAST(COALESCE(n3, 0) AS BIGINT) AS total_landing, CAST(COALESCE(n4, 0) AS BIGINT) AS total_drawdown,
       CAST(COALESCE(n5, 0) AS BIGINT) AS total_confirmation, CAST(COALESCE(n6, 0) AS BIGINT) AS total_pii,
       CAST(COALESCE(n7, 0) AS BIGINT) AS total_agreement,
       t1 AS latest_entry_ts, t2 AS latest_loan_hub_ts, t3 AS latest_landing_ts, t4 AS latest_drawdown_ts,
       t5 AS latest_confirmation_ts, t6 AS latest_pii_ts, t7 AS latest_agreement_ts,
       CAST(ad - CAST(timezone('UTC', created_at) AS DATE) AS BIGINT) AS days_created_to_agreement,
       CAST(ad - CAST(timezone('UTC', t1) AS DATE) AS BIGINT) AS days_entry_to_agreement,
       CAST(ad - CAST(timezone('UTC', t2) AS DATE) AS BIGINT) AS days_loan_hub_to_agreement,
       CAST(ad - CAST(timezone('UTC', t3) AS DATE) AS BIGINT) AS days_landing_to_agreement,
       CAST(ad - CAST(timezone('UTC', t4) AS DATE) AS BIGINT) AS days_drawdown_to_agreement,
       CAST(ad - CAST(timezone('UTC', t5) AS DATE) AS BIGINT) AS days_confirmation_to_agreement,
       CAST(ad - CAST(timezone('UTC', t6) AS DATE) AS BIGINT) AS days_pii_to_agreement,
       CAST(ad - CAST(timezone('UTC', t7) AS DATE) AS BIGINT) AS days_agreement_to_agreement
FROM j
