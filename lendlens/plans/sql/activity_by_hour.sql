-- Reminder read rate by local send hour and call answer rate by call hour.
WITH c AS (SELECT DISTINCT * FROM collection_calls),
p AS (
    SELECT *, trim(call_date) AS d, trim(call_time) AS t FROM c
),
days AS (
    SELECT *,
           COALESCE(
               CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE)
                    WHEN regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE)
                    WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                         THEN CAST(try_strptime(substr(d, 1, 10), '%Y-%m-%d') AS DATE) END,
               CASE WHEN COALESCE(d, '') = ''
                         AND regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN CAST(try_strptime(substr(t, 1, 10), '%Y-%m-%d') AS DATE) END) AS call_day
    FROM p
),
clean AS (
    SELECT upper(trim(card_no)) AS deal_reference, business_date, call_day,
           COALESCE(
               CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END,
               CASE WHEN regexp_full_match(t, '[0-9]{2}:[0-9]{2}:[0-9]{2}') AND call_day IS NOT NULL
                    THEN try_strptime(strftime(call_day, '%Y-%m-%d') || ' ' || t, '%Y-%m-%d %H:%M:%S') END) AS call_ts,
           status,
           CASE WHEN upper(trim(status)) IN ('PTP', 'PAID', 'PAYMENT PLAN', 'BROKEN PTP') THEN 'commitment_payment'
                WHEN upper(trim(status)) IN ('NO ANSWER', 'NO ANSWER - AUTO', 'BUSY', 'REJECTED', 'VOICEMAIL', 'DROPPED')
                     THEN 'unsuccessful_call'
                WHEN upper(trim(status)) IN ('CALL BACK', 'LEFT MESSAGE', 'NEGOTIATING', 'REFUSE TO PAY')
                     THEN 'successful_contact_no_commitment'
                WHEN upper(trim(status)) IN ('INVALID NUMBER', 'MOVED', 'SKIP TRACE') THEN 'data_information'
                WHEN upper(trim(status)) IN ('NEW', 'TRANSFER', 'REASSIGN') THEN 'workflow'
                WHEN upper(trim(status)) IN ('CHAT SENT', 'CHAT READ') THEN 'alternative_channel'
                WHEN upper(trim(status)) IN ('COMPLAINT - CONDUCT', 'COMPLAINT - HARDSHIP') THEN 'complaint_escalation'
                ELSE 'other' END AS status_category,
           COALESCE(person_contacted = 'RPC', true) AS is_rpc,
           COALESCE(person_contacted = 'TPC', false) AS is_tpc,
           COALESCE(upper(trim(status)) = 'PTP', false) AS is_ptp,
           CASE WHEN starts_with(COALESCE(campaign_name, ''), 'ROBOCALL') THEN 'robocall'
                WHEN starts_with(COALESCE(campaign_name, ''), 'WA_CHAT') THEN 'chat'
                WHEN COALESCE(starts_with(remark, 'Predictive'), false) THEN 'predictive'
                ELSE 'manual' END AS channel,
           collector, phone_type, dpd
    FROM days
),
e AS (
    SELECT 'Push_Notification' AS activity_type,
           CAST(hour(timezone('UTC', notification_created_at) + INTERVAL 7 HOUR) AS BIGINT) AS hour,
           notification_status = 'READ' AS pos FROM notifications
    UNION ALL
    SELECT 'Collection_Call', CAST(hour(call_ts) AS BIGINT),
           status_category IN ('commitment_payment', 'successful_contact_no_commitment', 'complaint_escalation')
    FROM clean WHERE call_ts IS NOT NULL
),
a AS (SELECT activity_type, hour, CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE pos) AS BIGINT) AS positives
      FROM e GROUP BY ALL)
SELECT activity_type, hour, events, positives, round(100.0 * positives / events, 2) AS rate_pct,
       hour >= 8 AND hour < 20 AS business_hour,
       100.0 * events / sum(events) OVER (PARTITION BY activity_type) AS share_of_type_pct
FROM a
