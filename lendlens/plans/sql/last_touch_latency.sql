-- Agreed offers: last message at or before agreement, its channel, and days from it to agreement.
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
ag AS (SELECT * FROM cur WHERE agreement_agreed_at IS NOT NULL),
t AS (SELECT a.loan_offer_id, arg_min(n.event_ts, (-epoch_us(n.event_ts), n.channel, n.event_type)) AS ts,
             arg_min(n.channel, (-epoch_us(n.event_ts), n.channel, n.event_type)) AS ch
      FROM ag a JOIN norm n ON n.customer_id = a.customer_id AND n.event_ts <= a.agreement_agreed_at GROUP BY 1)
SELECT a.loan_offer_id, a.customer_id,
       CASE WHEN date_trunc('month', timezone('UTC', a.agreement_agreed_at)) > date_trunc('month', timezone('UTC', a.created_at))
            THEN 'carry over' ELSE 'new' END AS source,
       t.ts AS last_touch_ts, t.ch AS last_channel,
       CAST(CAST(timezone('UTC', a.agreement_agreed_at) AS DATE) - CAST(timezone('UTC', t.ts) AS DATE) AS BIGINT) AS latency_days
FROM ag a LEFT JOIN t USING (loan_offer_id)
