-- First-month drawdowns with a due day up to 10, partner flag and start-month risk score through the person.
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
)
SELECT m.deal_reference, m.lfs_customer_id, m.facility_reference, m.start_date, m.first_due_date, m.plafond,
       strftime(m.first_due_date, '%Y-%m') AS cohort_month,
       CAST(CASE WHEN f.customer_id IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS flag_partner, b.ews_score
FROM mob0 m LEFT JOIN flag f ON f.customer_id = m.lfs_customer_id LEFT JOIN best b USING (deal_reference)
