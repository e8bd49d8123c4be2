-- Current state of every offer: newest version by change time then snapshot date; deleted offers removed.
WITH cur AS (
    SELECT * EXCLUDE (rn, is_deleted) FROM (
        SELECT loan_offer_id, customer_id, offer_status, product_code, risk_bracket, created_at, updated_at, expires_at,
               agreement_agreed_at, event_time, business_date AS last_seen_date, is_deleted,
               row_number() OVER (PARTITION BY loan_offer_id ORDER BY event_time DESC, business_date DESC) AS rn
        FROM (SELECT DISTINCT * FROM loan_offers))
    WHERE rn = 1 AND NOT COALESCE(is_deleted, false)
)
SELECT * FROM cur
