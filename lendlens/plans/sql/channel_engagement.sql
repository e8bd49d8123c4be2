-- Click-through rate per channel over offer windows, offers reached and channels used per reached offer.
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
used AS (SELECT loan_offer_id, (push_sent + push_click > 0)::INT + (inapp_sent + inapp_click > 0)::INT
                + (email_sent + email_click > 0)::INT + (sms_sent + sms_click > 0)::INT
                + (whatsapp_sent + whatsapp_click > 0)::INT AS n FROM cf),
l AS (SELECT 'push' AS channel, push_sent AS sent, push_click AS click, loan_offer_id FROM cf
      UNION ALL SELECT 'inapp', inapp_sent, inapp_click, loan_offer_id FROM cf
      UNION ALL SELECT 'email', email_sent, email_click, loan_offer_id FROM cf
      UNION ALL SELECT 'sms', sms_sent, sms_click, loan_offer_id FROM cf
      UNION ALL SELECT 'whatsapp', whatsapp_sent, whatsapp_click, loan_offer_id FROM cf)
SELECT l.channel, CAST(count(*) FILTER (WHERE sent + click > 0) AS BIGINT) AS offers_reached,
       CAST(sum(sent) AS BIGINT) AS sent, CAST(sum(click) AS BIGINT) AS clicks,
       round(100.0 * sum(click) / NULLIF(sum(sent), 0), 2) AS ctr_pct,
       avg(CAST(used.n AS DOUBLE)) FILTER (WHERE sent + click > 0) AS avg_channels_used
FROM l JOIN used USING (loan_offer_id) GROUP BY 1
