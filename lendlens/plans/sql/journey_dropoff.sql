-- Per offer month and stage: customers reaching it, loss from the stage before and share of entry.
WITH cur AS (
    SELECT * EXCLUDE (rn, is_deleted) FROM (
        SELECT loan_offer_id, customer_id, offer_status, product_code, risk_bracket, created_at, updated_at, expires_at,
               agreement_agreed_at, event_time, business_date AS last_seen_date, is_deleted,
               row_number() OVER (PARTITION BY loan_offer_id ORDER BY event_time DESC, business_date DESC) AS rn
        FROM (SELECT DISTINCT * FROM loan_offers))
    WHERE rn = 1 AND NOT COALESCE(is_deleted, false)
),
ev AS (
    SELECT DISTINCT c.loan_offer_id, c.created_at, e.*
    FROM app_events e JOIN cur c ON c.customer_id = e.customer_id
    WHERE e.event_time BETWEEN c.created_at AND COALESCE(c.agreement_agreed_at, c.expires_at)
),
staged AS (
    SELECT loan_offer_id, customer_id, event_time, event_name, session_id, created_at,
           CASE event_name WHEN 'Loan Banner Viewed' THEN 'entry' WHEN 'Loan Offer Viewed' THEN 'loan_hub'
                WHEN 'Limit Simulation Used' THEN 'landing' WHEN 'Loan Form Started' THEN 'drawdown'
                WHEN 'Loan Confirmation Viewed' THEN 'confirmation' WHEN 'KYC Selfie Submitted' THEN 'pii'
                WHEN 'Loan Agreement Viewed' THEN 'agreement' WHEN 'Loan Agreement Signed' THEN 'agreement'
                ELSE 'other' END AS stage_name
    FROM ev
),
months AS (SELECT DISTINCT strftime(timezone('UTC', created_at), '%Y-%m') AS offer_month FROM cur),
stages(stage_order, stage) AS (VALUES (1, 'entry'), (2, 'loan_hub'), (3, 'landing'), (4, 'drawdown'),
                                      (5, 'confirmation'), (6, 'pii'), (7, 'agreement')),
reach AS (SELECT strftime(timezone('UTC', created_at), '%Y-%m') AS offer_month, stage_name AS stage,
                 count(DISTINCT customer_id) AS n FROM staged WHERE stage_name <> 'other' GROUP BY ALL),
g AS (SELECT m.offer_month, CAST(s.stage_order AS BIGINT) AS stage_order, s.stage,
             CAST(COALESCE(r.n, 0) AS BIGINT) AS customers_reaching
      FROM months m CROSS JOIN stages s LEFT JOIN reach r ON r.offer_month = m.offer_month AND r.stage = s.stage)
SELECT offer_month, stage_order, stage, customers_reaching,
       lag(customers_reaching) OVER (PARTITION BY offer_month ORDER BY stage_order) - customers_reaching AS loss_from_prev,
       100.0 * customers_reaching / NULLIF(first_value(customers_reaching) OVER (PARTITION BY offer_month ORDER BY stage_order), 0)
         AS pct_of_entry
FROM g
