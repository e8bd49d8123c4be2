-- Distinct app events of each current offer's customer inside its window, with their journey stage.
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
)
SELECT loan_offer_id, customer_id, event_time, event_name, session_id,
       CASE event_name WHEN 'Loan Banner Viewed' THEN 'entry' WHEN 'Loan Offer Viewed' THEN 'loan_hub'
            WHEN 'Limit Simulation Used' THEN 'landing' WHEN 'Loan Form Started' THEN 'drawdown'
            WHEN 'Loan Confirmation Viewed' THEN 'confirmation' WHEN 'KYC Selfie Submitted' THEN 'pii'
            WHEN 'Loan Agreement Viewed' THEN 'agreement' WHEN 'Loan Agreement Signed' THEN 'agreement'
            ELSE 'other' END AS stage_name
FROM ev
