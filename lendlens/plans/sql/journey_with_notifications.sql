-- One row per offered customer: stage and channel features of their newest offer.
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
      FROM cur c LEFT JOIN agg a USING (loan_offer_id)),
jsf AS (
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
i AS (SELECT c.loan_offer_id, n.channel, n.event_type, CAST(timezone('UTC', n.event_ts) AS DATE) AS d
      FROM norm n JOIN cur c ON c.customer_id = n.customer_id
      WHERE n.event_ts > c.created_at AND n.event_ts < COALESCE(c.agreement_agreed_at, c.expires_at)),
a AS (SELECT loan_offer_id,
  count(*) FILTER (WHERE channel = 'push' AND event_type = 'Sent') AS ps, count(*) FILTER (WHERE channel = 'push' AND event_type = 'Click') AS pc,
  min(d) FILTER (WHERE channel = 'push') AS pf, max(d) FILTER (WHERE channel = 'push') AS pl,
  count(*) FILTER (WHERE channel = 'inapp' AND event_type = 'Sent') AS is_, count(*) FILTER (WHERE channel = 'inapp' AND event_type = 'Click') AS ic,
  min(d) FILTER (WHERE channel = 'inapp') AS if_, max(d) FILTER (WHERE channel = 'inapp') AS il,
  count(*) FILTER (WHERE channel = 'email' AND event_type = 'Sent') AS es, count(*) FILTER (WHERE channel = 'email' AND event_type = 'Click') AS ec,
  min(d) FILTER (WHERE channel = 'email') AS ef, max(d) FILTER (WHERE channel = 'email') AS el,
  count(*) FILTER (WHERE channel = 'sms' AND event_type = 'Sent') AS ss, count(*) FILTER (WHERE channel = 'sms' AND event_type = 'Click') AS sc,
  min(d) FILTER (WHERE channel = 'sms') AS sf, max(d) FILTER (WHERE channel = 'sms') AS sl,
  count(*) FILTER (WHERE channel = 'whatsapp' AND event_type = 'Sent') AS ws, count(*) FILTER (WHERE channel = 'whatsapp' AND event_type = 'Click') AS wc,
  min(d) FILTER (WHERE channel = 'whatsapp') AS wf, max(d) FILTER (WHERE channel = 'whatsapp') AS wl
  FROM i GROUP BY 1),
cf AS (
    SELECT c.loan_offer_id, c.customer_id,
      CAST(COALESCE(ps, 0) AS BIGINT) AS push_sent, CAST(COALESCE(pc, 0) AS BIGINT) AS push_click, pf AS push_first_date, pl AS push_last_date,
      CAST(COALESCE(is_, 0) AS BIGINT) AS inapp_sent, CAST(COALESCE(ic, 0) AS BIGINT) AS inapp_click, if_ AS inapp_first_date, il AS inapp_last_date,
      CAST(COALESCE(es, 0) AS BIGINT) AS email_sent, CAST(COALESCE(ec, 0) AS BIGINT) AS email_click, ef AS email_first_date, el AS email_last_date,
      CAST(COALESCE(ss, 0) AS BIGINT) AS sms_sent, CAST(COALESCE(sc, 0) AS BIGINT) AS sms_click, sf AS sms_first_date, sl AS sms_last_date,
      CAST(COALESCE(ws, 0) AS BIGINT) AS whatsapp_sent, CAST(COALESCE(wc, 0) AS BIGINT) AS whatsapp_click, wf AS whatsapp_first_date,
      wl AS whatsapp_last_date
    FROM cur c LEFT JOIN a USING (loan_offer_id)
),
newest AS (SELECT customer_id, loan_offer_id FROM cur WHERE customer_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, loan_offer_id DESC) = 1)
SELECT n.customer_id, n.loan_offer_id, j.total_entry, j.total_loan_hub, j.total_landing, j.total_drawdown,
       j.total_confirmation, j.total_pii, j.total_agreement, j.days_created_to_agreement,
       c.push_sent, c.push_click, c.inapp_sent, c.inapp_click, c.email_sent, c.email_click, c.sms_sent, c.sms_click,
       c.whatsapp_sent, c.whatsapp_click
FROM newest n LEFT JOIN jsf j USING (loan_offer_id) LEFT JOIN cf c USING (loan_offer_id)
