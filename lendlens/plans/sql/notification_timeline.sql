-- Messages from 30 days before each current offer onward, placed on the offer timeline.
WITH cur AS (
    SELECT * EXCLUDE (rn, is_deleted) FROM (
        SELECT loan_offer_id, customer_id, offer_status, product_code, risk_bracket, created_at, updated_at, expires_at,
               agreement_agreed_at, event_time, business_date AS last_seen_date, is_deleted,
               row_number() OVER (PARTITION BY loan_offer_id ORDER BY event_time DESC, business_date DESC) AS rn
        FROM (SELECT DISTINCT * FROM loan_offers))
    WHERE rn = 1 AND NOT COALESCE(is_deleted, false)
),
m AS (SELECT DISTINCT * FROM campaign_messages),
r AS (SELECT *, lower(trim(channel)) AS ch FROM m
      WHERE event_name IN ('Notification Sent', 'Notification Clicked', 'Notification Viewed')),
norm AS (
    SELECT customer_id, ch AS channel, CASE WHEN event_name = 'Notification Clicked' THEN 'Click' ELSE 'Sent' END AS event_type,
           event_ts, campaign_name FROM r WHERE ch <> 'whatsapp'
    UNION ALL SELECT customer_id, ch, 'Sent', event_ts, campaign_name FROM r WHERE ch = 'whatsapp'
    UNION ALL SELECT customer_id, ch, 'Click', read_at, campaign_name FROM r WHERE ch = 'whatsapp' AND read_at IS NOT NULL
),
p AS (SELECT c.loan_offer_id, c.customer_id, n.channel, n.event_type, n.event_ts,
             CAST(CAST(timezone('UTC', n.event_ts) AS DATE) - CAST(timezone('UTC', c.created_at) AS DATE) AS BIGINT) AS days_from_offer,
             COALESCE(n.event_ts > c.created_at AND n.event_ts < COALESCE(c.agreement_agreed_at, c.expires_at), false) AS in_window,
             COALESCE(c.agreement_agreed_at IS NOT NULL AND n.event_ts > c.agreement_agreed_at, false) AS after_conversion
      FROM norm n JOIN cur c ON c.customer_id = n.customer_id WHERE n.event_ts >= c.created_at - INTERVAL 30 DAY)
SELECT *, min(days_from_offer) OVER (PARTITION BY loan_offer_id) AS first_offset,
       max(days_from_offer) OVER (PARTITION BY loan_offer_id) AS last_offset
FROM p
