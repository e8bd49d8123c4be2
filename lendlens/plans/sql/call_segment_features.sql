-- Seven overlapping call segments x (total, seven outcome groups, distinct collectors) per cohort loan.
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
vint AS (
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
calls AS (
    SELECT k.deal_reference, d.collector, d.phone_type, CASE WHEN upper(trim(status)) IN ('PTP', 'PAID', 'PAYMENT PLAN', 'BROKEN PTP') THEN 'commitment_payment' WHEN upper(trim(status)) IN ('NO ANSWER', 'NO ANSWER - AUTO', 'BUSY', 'REJECTED', 'VOICEMAIL', 'DROPPED') THEN 'unsuccessful_call' WHEN upper(trim(status)) IN ('CALL BACK', 'LEFT MESSAGE', 'NEGOTIATING', 'REFUSE TO PAY') THEN 'successful_contact_no_commitment' WHEN upper(trim(status)) IN ('INVALID NUMBER', 'MOVED', 'SKIP TRACE') THEN 'data_information' WHEN upper(trim(status)) IN ('NEW', 'TRANSFER', 'REASSIGN') THEN 'workflow' WHEN upper(trim(status)) IN ('CHAT SENT', 'CHAT READ') THEN 'alternative_channel' WHEN upper(trim(status)) IN ('COMPLAINT - CONDUCT', 'COMPLAINT - HARDSHIP') THEN 'complaint_escalation' ELSE 'other' END AS grp,
           COALESCE(starts_with(d.remark, 'Predictive'), false) AS pred,
           COALESCE(d.person_contacted = 'RPC', true) AS rpc, COALESCE(d.person_contacted = 'TPC', false) AS tpc
    FROM cohort k JOIN days d ON upper(trim(d.card_no)) = k.deal_reference
    WHERE d.call_day IS NOT NULL AND d.call_day <= k.first_due_date + INTERVAL 1 MONTH
),
a AS (SELECT deal_reference,
          count(*) FILTER (WHERE pred) AS pred_total_calls,
          count(*) FILTER (WHERE pred AND grp = 'commitment_payment') AS pred_commitment_payment,
          count(*) FILTER (WHERE pred AND grp = 'unsuccessful_call') AS pred_unsuccessful_call,
          count(*) FILTER (WHERE pred AND grp = 'successful_contact_no_commitment') AS pred_successful_contact_no_commitment,
          count(*) FILTER (WHERE pred AND grp = 'data_information') AS pred_data_information,
          count(*) FILTER (WHERE pred AND grp = 'workflow') AS pred_workflow,
          count(*) FILTER (WHERE pred AND grp = 'alternative_channel') AS pred_alternative_channel,
          count(*) FILTER (WHERE pred AND grp = 'complaint_escalation') AS pred_complaint_escalation,
          count(DISTINCT collector) FILTER (WHERE pred) AS pred_collectors,
          count(*) FILTER (WHERE NOT pred) AS manual_total_calls,
          count(*) FILTER (WHERE NOT pred AND grp = 'commitment_payment') AS manual_commitment_payment,
          count(*) FILTER (WHERE NOT pred AND grp = 'unsuccessful_call') AS manual_unsuccessful_call,
          count(*) FILTER (WHERE NOT pred AND grp = 'successful_contact_no_commitment') AS manual_successful_contact_no_commitment,
          count(*) FILTER (WHERE NOT pred AND grp = 'data_information') AS manual_data_information,
          count(*) FILTER (WHERE NOT pred AND grp = 'workflow') AS manual_workflow,
          count(*) FILTER (WHERE NOT pred AND grp = 'alternative_channel') AS manual_alternative_channel,
          count(*) FILTER (WHERE NOT pred AND grp = 'complaint_escalation') AS manual_complaint_escalation,
          count(DISTINCT collector) FILTER (WHERE NOT pred) AS manual_collectors,
          count(*) FILTER (WHERE rpc) AS rpc_total_calls,
          count(*) FILTER (WHERE rpc AND grp = 'commitment_payment') AS rpc_commitment_payment,
          count(*) FILTER (WHERE rpc AND grp = 'unsuccessful_call') AS rpc_unsuccessful_call,
          count(*) FILTER (WHERE rpc AND grp = 'successful_contact_no_commitment') AS rpc_successful_contact_no_commitment,
          count(*) FILTER (WHERE rpc AND grp = 'data_information') AS rpc_data_information,
          count(*) FILTER (WHERE rpc AND grp = 'workflow') AS rpc_workflow,
          count(*) FILTER (WHERE rpc AND grp = 'alternative_channel') AS rpc_alternative_channel,
          count(*) FILTER (WHERE rpc AND grp = 'complaint_escalation') AS rpc_complaint_escalation,
          count(DISTINCT collector) FILTER (WHERE rpc) AS rpc_collectors,
          count(*) FILTER (WHERE tpc) AS tpc_total_calls,
          count(*) FILTER (WHERE tpc AND grp = 'commitment_payment') AS tpc_commitment_payment,
          count(*) FILTER (WHERE tpc AND grp = 'unsuccessful_call') AS tpc_unsuccessful_call,
          count(*) FILTER (WHERE tpc AND grp = 'successful_contact_no_commitment') AS tpc_successful_contact_no_commitment,
          count(*) FILTER (WHERE tpc AND grp = 'data_information') AS tpc_data_information,
          count(*) FILTER (WHERE tpc AND grp = 'workflow') AS tpc_workflow,
          count(*) FILTER (WHERE tpc AND grp = 'alternative_channel') AS tpc_alternative_channel,
          count(*) FILTER (WHERE tpc AND grp = 'complaint_escalation') AS tpc_complaint_escalation,
          count(DISTINCT collector) FILTER (WHERE tpc) AS tpc_collectors,
          count(*) FILTER (WHERE COALESCE(phone_type = 'Main Phone', false)) AS main_total_calls,
          count(*) FILTER (WHERE COALESCE(phone_type = 'Main Phone', false) AND grp = 'commitment_payment') AS main_commitment_payment,
          count(*) FILTER (WHERE COALESCE(phone_type = 'Main Phone', false) AND grp = 'unsuccessful_call') AS main_unsuccessful_call,
          count(*) FILTER (WHERE COALESCE(phone_type = 'Main Phone', false) AND grp = 'successful_contact_no_commitment') AS main_successful_contact_no_commitment,
          count(*) FILTER (WHERE COALESCE(phone_type = 'Main Phone', false) AND grp = 'data_information') AS main_data_information,
          count(*) FILTER (WHERE COALESCE(phone_type = 'Main Phone', false) AND grp = 'workflow') AS main_workflow,
          count(*) FILTER (WHERE COALESCE(phone_type = 'Main Phone', false) AND grp = 'alternative_channel') AS main_alternative_channel,
          count(*) FILTER (WHERE COALESCE(phone_type = 'Main Phone', false) AND grp = 'complaint_escalation') AS main_complaint_escalation,
          count(DISTINCT collector) FILTER (WHERE COALESCE(phone_type = 'Main Phone', false)) AS main_collectors,
          count(*) FILTER (WHERE COALESCE(phone_type = 'Emergency Contact', false)) AS emergency_total_calls,
          count(*) FILTER (WHERE COALESCE(phone_type = 'Emergency Contact', false) AND grp = 'commitment_payment') AS emergency_commitment_payment,
          count(*) FILTER (WHERE COALESCE(phone_type = 'Emergency Contact', false) AND grp = 'unsuccessful_call') AS emergency_unsuccessful_call,
          count(*) FILTER (WHERE COALESCE(phone_type = 'Emergency Contact', false) AND grp = 'successful_contact_no_commitment') AS emergency_successful_contact_no_commitment,
          count(*) FILTER (WHERE COALESCE(phone_type = 'Emergency Contact', false) AND grp = 'data_information') AS emergency_data_information,
          count(*) FILTER (WHERE COALESCE(phone_type = 'Emergency Contact', false) AND grp = 'workflow') AS emergency_workflow,
          count(*) FILTER (WHERE COALESCE(phone_type = 'Emergency Contact', false) AND grp = 'alternative_channel') AS emergency_alternative_channel,
          count(*) FILTER (WHERE COALESCE(phone_type = 'Emergency Contact', false) AND grp = 'complaint_escalation') AS emergency_complaint_escalation,
          count(DISTINCT collector) FILTER (WHERE COALESCE(phone_type = 'Emergency Contact', false)) AS emergency_collectors,
          count(*) FILTER (WHERE COALESCE(phone_type = 'Office', false)) AS office_total_calls,
          count(*) FILTER (WHERE COALESCE(phone_type = 'Office', false) AND grp = 'commitment_payment') AS office_commitment_payment,
          count(*) FILTER (WHERE COALESCE(phone_type = 'Office', false) AND grp = 'unsuccessful_call') AS office_unsuccessful_call,
          count(*) FILTER (WHERE COALESCE(phone_type = 'Office', false) AND grp = 'successful_contact_no_commitment') AS office_successful_contact_no_commitment,
          count(*) FILTER (WHERE COALESCE(phone_type = 'Office', false) AND grp = 'data_information') AS office_data_information,
          count(*) FILTER (WHERE COALESCE(phone_type = 'Office', false) AND grp = 'workflow') AS office_workflow,
          count(*) FILTER (WHERE COALESCE(phone_type = 'Office', false) AND grp = 'alternative_channel') AS office_alternative_channel,
          count(*) FILTER (WHERE COALESCE(phone_type = 'Office', false) AND grp = 'complaint_escalation') AS office_complaint_escalation,
          count(DISTINCT collector) FILTER (WHERE COALESCE(phone_type = 'Office', false)) AS office_collectors
      FROM calls GROUP BY 1)
SELECT k.deal_reference,
       CAST(COALESCE(a.pred_total_calls, 0) AS BIGINT) AS pred_total_calls,
       CAST(COALESCE(a.pred_commitment_payment, 0) AS BIGINT) AS pred_commitment_payment,
       CAST(COALESCE(a.pred_unsuccessful_call, 0) AS BIGINT) AS pred_unsuccessful_call,
       CAST(COALESCE(a.pred_successful_contact_no_commitment, 0) AS BIGINT) AS pred_successful_contact_no_commitment,
       CAST(COALESCE(a.pred_data_information, 0) AS BIGINT) AS pred_data_information,
       CAST(COALESCE(a.pred_workflow, 0) AS BIGINT) AS pred_workflow,
       CAST(COALESCE(a.pred_alternative_channel, 0) AS BIGINT) AS pred_alternative_channel,
       CAST(COALESCE(a.pred_complaint_escalation, 0) AS BIGINT) AS pred_complaint_escalation,
       CAST(a.pred_collectors AS BIGINT) AS pred_collectors,
       CAST(COALESCE(a.manual_total_calls, 0) AS BIGINT) AS manual_total_calls,
       CAST(COALESCE(a.manual_commitment_payment, 0) AS BIGINT) AS manual_commitment_payment,
       CAST(COALESCE(a.manual_unsuccessful_call, 0) AS BIGINT) AS manual_unsuccessful_call,
       CAST(COALESCE(a.manual_successful_contact_no_commitment, 0) AS BIGINT) AS manual_successful_contact_no_commitment,
       CAST(COALESCE(a.manual_data_information, 0) AS BIGINT) AS manual_data_information,
       CAST(COALESCE(a.manual_workflow, 0) AS BIGINT) AS manual_workflow,
       CAST(COALESCE(a.manual_alternative_channel, 0) AS BIGINT) AS manual_alternative_channel,
       CAST(COALESCE(a.manual_complaint_escalation, 0) AS BIGINT) AS manual_complaint_escalation,
       CAST(a.manual_collectors AS BIGINT) AS manual_collectors,
       CAST(COALESCE(a.rpc_total_calls, 0) AS BIGINT) AS rpc_total_calls,
       CAST(COALESCE(a.rpc_commitment_payment, 0) AS BIGINT) AS rpc_commitment_payment,
       CAST(COALESCE(a.rpc_unsuccessful_call, 0) AS BIGINT) AS rpc_unsuccessful_call,
       CAST(COALESCE(a.rpc_successful_contact_no_commitment, 0) AS BIGINT) AS rpc_successful_contact_no_commitment,
       CAST(COALESCE(a.rpc_data_information, 0) AS BIGINT) AS rpc_data_information,
       CAST(COALESCE(a.rpc_workflow, 0) AS BIGINT) AS rpc_workflow,
       CAST(COALESCE(a.rpc_alternative_channel, 0) AS BIGINT) AS rpc_alternative_channel,
       CAST(COALESCE(a.rpc_complaint_escalation, 0) AS BIGINT) AS rpc_complaint_escalation,
       CAST(a.rpc_collectors AS BIGINT) AS rpc_collectors,
       CAST(COALESCE(a.tpc_total_calls, 0) AS BIGINT) AS tpc_total_calls,
       CAST(COALESCE(a.tpc_commitment_payment, 0) AS BIGINT) AS tpc_commitment_payment,
       CAST(COALESCE(a.tpc_unsuccessful_call, 0) AS BIGINT) AS tpc_unsuccessful_call,
       CAST(COALESCE(a.tpc_successful_contact_no_commitment, 0) AS BIGINT) AS tpc_successful_contact_no_commitment,
       CAST(COALESCE(a.tpc_data_information, 0) AS BIGINT) AS tpc_data_information,
       CAST(COALESCE(a.tpc_workflow, 0) AS BIGINT) AS tpc_workflow,
       CAST(COALESCE(a.tpc_alternative_channel, 0) AS BIGINT) AS tpc_alternative_channel,
       CAST(COALESCE(a.tpc_complaint_escalation, 0) AS BIGINT) AS tpc_complaint_escalation,
       CAST(a.tpc_collectors AS BIGINT) AS tpc_collectors,
       CAST(COALESCE(a.main_total_calls, 0) AS BIGINT) AS main_total_calls,
       CAST(COALESCE(a.main_commitment_payment, 0) AS BIGINT) AS main_commitment_payment,
       CAST(COALESCE(a.main_unsuccessful_call, 0) AS BIGINT) AS main_unsuccessful_call,
       CAST(COALESCE(a.main_successful_contact_no_commitment, 0) AS BIGINT) AS main_successful_contact_no_commitment,
       CAST(COALESCE(a.main_data_information, 0) AS BIGINT) AS main_data_information,
       CAST(COALESCE(a.main_workflow, 0) AS BIGINT) AS main_workflow,
       CAST(COALESCE(a.main_alternative_channel, 0) AS BIGINT) AS main_alternative_channel,
       CAST(COALESCE(a.main_complaint_escalation, 0) AS BIGINT) AS main_complaint_escalation,
       CAST(a.main_collectors AS BIGINT) AS main_collectors,
       CAST(COALESCE(a.emergency_total_calls, 0) AS BIGINT) AS emergency_total_calls,
       CAST(COALESCE(a.emergency_commitment_payment, 0) AS BIGINT) AS emergency_commitment_payment,
       CAST(COALESCE(a.emergency_unsuccessful_call, 0) AS BIGINT) AS emergency_unsuccessful_call,
       CAST(COALESCE(a.emergency_successful_contact_no_commitment, 0) AS BIGINT) AS emergency_successful_contact_no_commitment,
       CAST(COALESCE(a.emergency_data_information, 0) AS BIGINT) AS emergency_data_information,
       CAST(COALESCE(a.emergency_workflow, 0) AS BIGINT) AS emergency_workflow,
       CAST(COALESCE(a.emergency_alternative_channel, 0) AS BIGINT) AS emergency_alternative_channel,
       CAST(COALESCE(a.emergency_complaint_escalation, 0) AS BIGINT) AS emergency_complaint_escalation,
       CAST(a.emergency_collectors AS BIGINT) AS emergency_collectors,
       CAST(COALESCE(a.office_total_calls, 0) AS BIGINT) AS office_total_calls,
       CAST(COALESCE(a.office_commitment_payment, 0) AS BIGINT) AS office_commitment_payment,
       CAST(COALESCE(a.office_unsuccessful_call, 0) AS BIGINT) AS office_unsuccessful_call,
       CAST(COALESCE(a.office_successful_contact_no_commitment, 0) AS BIGINT) AS office_successful_contact_no_commitment,
       CAST(COALESCE(a.office_data_information, 0) AS BIGINT) AS office_data_information,
       CAST(COALESCE(a.office_workflow, 0) AS BIGINT) AS office_workflow,
       CAST(COALESCE(a.office_alternative_channel, 0) AS BIGINT) AS office_alternative_channel,
       CAST(COALESCE(a.office_complaint_escalation, 0) AS BIGINT) AS office_complaint_escalation,
       CAST(a.office_collectors AS BIGINT) AS office_collectors
FROM cohort k LEFT JOIN a USING (deal_reference)
