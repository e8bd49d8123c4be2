-- Daily volume per activity type over the full calendar, with no-activity and low-volume alerts.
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
act AS (
    SELECT call_day AS activity_date, 'Collection_Call' AS activity_type, upper(trim(status)) AS status, dpd > 0 AS is_dpd,
           channel, status_category AS category, deal_reference, collector,
           status_category <> 'data_information' AS active,
           status_category IN ('commitment_payment', 'successful_contact_no_commitment', 'complaint_escalation') AS answered,
           is_rpc AS rpc, is_tpc AS tpc, is_ptp AS ptp, strftime(call_ts, '%H:%M:%S') AS t
    FROM clean WHERE deal_reference IS NOT NULL AND call_day IS NOT NULL
    UNION ALL
    SELECT CAST(timezone('UTC', notification_created_at) AS DATE), 'Push_Notification', notification_status,
           starts_with(notification_code, 'OVERDUE'), 'push', lower(notification_status),
           regexp_extract(deep_link, 'dealRef=([A-Za-z0-9]+)', 1), NULL,
           notification_status <> 'FAILED', notification_status = 'READ', notification_status = 'READ', false, false,
           strftime(timezone('UTC', notification_created_at), '%H:%M:%S')
    FROM notifications WHERE COALESCE(regexp_extract(deep_link, 'dealRef=([A-Za-z0-9]+)', 1), '') <> ''
),
mon AS (
    SELECT activity_date, activity_type, status, is_dpd, channel, category, CAST(count(*) AS BIGINT) AS activity_count,
           CAST(count(DISTINCT collector) AS BIGINT) AS collectors, CAST(count(DISTINCT deal_reference) AS BIGINT) AS loans,
           CAST(count(*) FILTER (WHERE active) AS BIGINT) AS active_calls,
           CAST(count(*) FILTER (WHERE answered) AS BIGINT) AS answered_calls,
           CAST(count(*) FILTER (WHERE rpc) AS BIGINT) AS rpc_calls, CAST(count(*) FILTER (WHERE tpc) AS BIGINT) AS tpc_calls,
           CAST(count(*) FILTER (WHERE ptp) AS BIGINT) AS ptp_calls, min(t) AS min_time, max(t) AS max_time,
           dayname(activity_date) AS day_of_week
    FROM act GROUP BY activity_date, activity_type, status, is_dpd, channel, category
),
calendar AS (SELECT CAST(unnest(generate_series(min(activity_date), max(activity_date), INTERVAL 1 DAY)) AS DATE) AS day FROM mon),
types AS (SELECT DISTINCT activity_type FROM mon),
v AS (SELECT activity_date AS day, activity_type, sum(activity_count) AS volume FROM mon GROUP BY ALL)
SELECT d.day, t.activity_type, CAST(COALESCE(v.volume, 0) AS BIGINT) AS volume,
       CASE WHEN COALESCE(v.volume, 0) = 0 THEN 'no_activity' WHEN v.volume < 10 THEN 'low_volume' END AS alert
FROM calendar d CROSS JOIN types t LEFT JOIN v ON v.day = d.day AND v.activity_type = t.activity_type
