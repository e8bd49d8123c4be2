-- Overdue borrowers with their calls so far, risk group, priority tier and calls left on 2026-01-05.
WITH overdue AS (
    SELECT * FROM (
        SELECT * FROM loan_vintage
        WHERE business_date = (SELECT max(business_date) FROM loan_vintage WHERE business_date <= DATE '2026-01-05')
        QUALIFY row_number() OVER (PARTITION BY deal_reference ORDER BY loaded_at DESC) = 1)
    WHERE loan_status = 'ACTIVE' AND dpd > 0
),
raw_calls AS (SELECT DISTINCT * FROM collection_calls),
calls AS (
    SELECT upper(trim(card_no)) AS deal_reference, upper(trim(status)) AS st,
           CASE WHEN regexp_full_match(trim(call_date), '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?') THEN TRY_CAST(left(trim(call_date), 10) AS DATE)
                WHEN regexp_full_match(trim(call_date), '\d\d/\d\d/\d{4}') THEN CAST(try_strptime(trim(call_date), '%d/%m/%Y') AS DATE)
                WHEN COALESCE(trim(call_date), '') = '' AND regexp_full_match(trim(call_time), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN TRY_CAST(left(trim(call_time), 10) AS DATE) END AS call_day
    FROM raw_calls
),
mine AS (
    SELECT o.lfs_customer_id, c.* FROM overdue o JOIN calls c USING (deal_reference) WHERE call_day <= DATE '2026-01-05'
),
called AS (
    SELECT lfs_customer_id, count(*) AS calls,
           bool_or(st IN ('PTP', 'PAID', 'PAYMENT PLAN', 'BROKEN PTP', 'CALL BACK', 'LEFT MESSAGE', 'NEGOTIATING', 'REFUSE TO PAY',
                          'COMPLAINT - CONDUCT', 'COMPLAINT - HARDSHIP')) AS reached,
           bool_or(st IN ('INVALID NUMBER', 'REFUSE TO PAY') AND call_day = last_day_called) AS refused
    FROM (SELECT *, max(call_day) OVER (PARTITION BY lfs_customer_id) AS last_day_called FROM mine) GROUP BY 1
),
links AS (SELECT DISTINCT customer_id, id_number FROM bank_customers WHERE id_number IS NOT NULL),
risk AS (
    SELECT a.customer_id AS lfs_customer_id, l.risk_group
    FROM links a JOIN links b USING (id_number) JOIN eligibility_lists l ON l.customer_id = b.customer_id
    WHERE l.risk_group IS NOT NULL AND l.business_date <= DATE '2026-01-05'
    QUALIFY row_number() OVER (PARTITION BY a.customer_id ORDER BY l.business_date DESC,
                               CASE l.risk_group WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END) = 1
),
base AS (
    SELECT lfs_customer_id, count(*) AS overdue_loans, sum(plafond) AS amount, max(dpd) AS worst_dpd FROM overdue GROUP BY 1
),
tiered AS (
    SELECT base.*, COALESCE(calls, 0) AS calls, COALESCE(reached, false) AS reached, COALESCE(risk_group, 'MEDIUM') AS risk_group,
           CASE WHEN refused THEN 'P3'
                WHEN amount > 20000000 AND reached AND risk_group = 'HIGH' THEN 'P0'
                WHEN amount < 5000000 AND calls > 0 AND NOT reached AND risk_group = 'LOW' THEN 'P2' ELSE 'P1' END AS tier
    FROM base LEFT JOIN called USING (lfs_customer_id) LEFT JOIN risk USING (lfs_customer_id)
)
SELECT *, greatest(CASE tier WHEN 'P0' THEN 15 WHEN 'P1' THEN 10 WHEN 'P2' THEN 5 ELSE 0 END - calls, 0) AS calls_left FROM tiered
