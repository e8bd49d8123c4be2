-- Per cohort loan: first and last call before and on-or-after the due date (calls up to due + 1 month).
WITH vint AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_reference, business_date ORDER BY loaded_at DESC) AS rn
        FROM loan_vintage) WHERE rn = 1
),
mob0 AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_reference ORDER BY business_date) AS r FROM vint
        WHERE mob = 0 AND date_trunc('month', start_date) = date_trunc('month', facility_start_date)
          AND first_due_date IS NOT NULL AND day(first_due_date) < 11)
    WHERE r = 1
),
links AS (SELECT DISTINCT customer_id, id_number FROM bank_customers WHERE id_number IS NOT NULL AND customer_id IS NOT NULL),
partner AS (SELECT DISTINCT id_number FROM bank_customers WHERE customer_source = 'PARTNER_WALLET' AND id_number IS NOT NULL),
flag AS (
    SELECT DISTINCT l.customer_id FROM links l JOIN partner p USING (id_number)
),
cand AS (
    SELECT m.deal_reference, e.business_date, e.ews_calibrated_score
    FROM mob0 m
    JOIN links a ON a.customer_id = m.lfs_customer_id
    JOIN links b ON b.id_number = a.id_number
    JOIN eligibility_lists e ON e.customer_id = b.customer_id
         AND date_trunc('month', e.business_date) = date_trunc('month', m.start_date)
    WHERE e.ews_calibrated_score IS NOT NULL
),
best AS (
    SELECT deal_reference, ews_calibrated_score AS ews_score FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_reference ORDER BY business_date DESC, ews_calibrated_score) AS r
        FROM cand) WHERE r = 1
),
cohort AS (
    SELECT m.deal_reference, m.lfs_customer_id, m.facility_reference, m.start_date, m.first_due_date, m.plafond,
           strftime(m.first_due_date, '%Y-%m') AS cohort_month,
           CAST(CASE WHEN f.customer_id IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS flag_partner, b.ews_score
    FROM mob0 m LEFT JOIN flag f ON f.customer_id = m.lfs_customer_id LEFT JOIN best b USING (deal_reference)
),
c AS (SELECT DISTINCT * FROM collection_calls),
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
kc AS (
    SELECT k.deal_reference, k.first_due_date AS due_date, cl.call_day, cl.status_category
    FROM cohort k JOIN clean cl USING (deal_reference)
    WHERE cl.call_day IS NOT NULL AND cl.call_day <= k.first_due_date + INTERVAL 1 MONTH
),
a AS (
    SELECT deal_reference,
           min(call_day) FILTER (WHERE call_day < due_date) AS fb, max(call_day) FILTER (WHERE call_day < due_date) AS lb,
           min(call_day) FILTER (WHERE call_day >= due_date) AS fa, max(call_day) FILTER (WHERE call_day >= due_date) AS la,
           count(*) FILTER (WHERE call_day < due_date AND status_category = 'commitment_payment') AS cb,
           count(*) FILTER (WHERE call_day >= due_date AND status_category = 'commitment_payment') AS ca,
           count(*) FILTER (WHERE call_day < due_date AND status_category = 'unsuccessful_call') AS ub,
           count(*) FILTER (WHERE call_day >= due_date AND status_category = 'unsuccessful_call') AS ua
    FROM kc GROUP BY 1
)
SELECT k.deal_reference, k.first_due_date AS due_date, a.fb AS first_call_before_due, a.lb AS last_call_before_due,
       a.fa AS first_call_after_due, a.la AS last_call_after_due,
       CAST(a.fb - k.first_due_date AS BIGINT) AS diff_first_before, CAST(a.lb - k.first_due_date AS BIGINT) AS diff_last_before,
       CAST(a.fa - k.first_due_date AS BIGINT) AS diff_first_after, CAST(a.la - k.first_due_date AS BIGINT) AS diff_last_after,
       CAST(COALESCE(a.cb, 0) AS BIGINT) AS commitment_before_due, CAST(COALESCE(a.ca, 0) AS BIGINT) AS commitment_after_due,
       CAST(COALESCE(a.ub, 0) AS BIGINT) AS unsuccessful_before_due, CAST(COALESCE(a.ua, 0) AS BIGINT) AS unsuccessful_after_due
FROM cohort k LEFT JOIN a USING (deal_reference)
