-- For campaigns matching the carry-over and last-chance patterns: per channel dates, volume and customers.
WITH m AS (SELECT DISTINCT * FROM campaign_messages),
r AS (SELECT *, lower(trim(channel)) AS ch FROM m
      WHERE event_name IN ('Notification Sent', 'Notification Clicked', 'Notification Viewed')),
norm AS (
    SELECT customer_id, ch AS channel, CASE WHEN event_name = 'Notification Clicked' THEN 'Click' ELSE 'Sent' END AS event_type,
           event_ts, campaign_name FROM r WHERE ch <> 'whatsapp'
    UNION ALL SELECT customer_id, ch, 'Sent', event_ts, campaign_name FROM r WHERE ch = 'whatsapp'
    UNION ALL SELECT customer_id, ch, 'Click', read_at, campaign_name FROM r WHERE ch = 'whatsapp' AND read_at IS NOT NULL
)
SELECT channel, min(CAST(timezone('UTC', event_ts) AS DATE)) AS first_date, max(CAST(timezone('UTC', event_ts) AS DATE)) AS last_date,
       CAST(count(*) AS BIGINT) AS messages, CAST(count(*) FILTER (WHERE event_type = 'Sent') AS BIGINT) AS sent,
       CAST(count(*) FILTER (WHERE event_type = 'Click') AS BIGINT) AS clicks,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM norm
WHERE campaign_name LIKE 'DL\_%carryover%' ESCAPE '\' OR campaign_name LIKE 'DL\_%last\_chance%' ESCAPE '\'
GROUP BY 1
