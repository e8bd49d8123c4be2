-- Each loan's calls from origination to 60 days after the due date, with days from due and a timing bucket.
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
vint AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_reference, business_date ORDER BY loaded_at DESC) AS rn
        FROM loan_vintage) WHERE rn = 1
),
loans AS (
    SELECT deal_reference, start_date, COALESCE(first_due_date, CAST(start_date + INTERVAL 1 MONTH AS DATE)) AS due_date
    FROM (SELECT *, row_number() OVER (PARTITION BY deal_reference ORDER BY business_date) AS r FROM vint WHERE mob = 0)
    WHERE r = 1
),
d AS (
    SELECT c.deal_reference, l.due_date, c.call_day, c.status_category, c.channel,
           CAST(c.call_day - l.due_date AS BIGINT) AS days_from_due, c.collector, c.dpd
    FROM clean c JOIN loans l USING (deal_reference)
    WHERE c.call_day IS NOT NULL AND c.call_day BETWEEN l.start_date AND l.due_date + INTERVAL 60 DAY
)
SELECT deal_reference, due_date, call_day, status_category, channel, days_from_due,
       CASE WHEN days_from_due < 0 THEN 'before' WHEN days_from_due = 0 THEN 'on' WHEN days_from_due <= 3 THEN '1-3'
            WHEN days_from_due <= 7 THEN '4-7' ELSE 'later' END AS timing_bucket, collector, dpd
FROM d
