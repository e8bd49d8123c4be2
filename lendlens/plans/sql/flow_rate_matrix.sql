-- Month-end to next month-end transitions from an active DPD bucket.
WITH vint AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_reference, business_date ORDER BY loaded_at DESC) AS rn
        FROM loan_vintage) WHERE rn = 1 AND business_date = last_day(business_date)
),
b AS (
    SELECT *, CAST(CASE WHEN COALESCE(dpd, 0) <= 0 THEN 0 WHEN dpd <= 30 THEN 1 WHEN dpd <= 60 THEN 2
                        WHEN dpd <= 90 THEN 3 WHEN dpd <= 120 THEN 4 WHEN dpd <= 150 THEN 5 WHEN dpd <= 180 THEN 6
                        ELSE 7 END AS BIGINT) AS bucket
    FROM vint
),
pairs AS (
    SELECT strftime(f.business_date, '%Y-%m') AS from_month, f.bucket AS from_bucket,
           CASE WHEN t.deal_reference IS NULL THEN 'exit' WHEN t.loan_status = 'WO' THEN 'WO'
                WHEN t.loan_status = 'CLOSED' THEN 'closed' ELSE CAST(t.bucket AS VARCHAR) END AS to_state
    FROM b f
    LEFT JOIN b t ON t.deal_reference = f.deal_reference
         AND t.business_date = last_day(f.business_date + INTERVAL 1 MONTH)
    WHERE f.loan_status = 'ACTIVE' AND f.business_date < (SELECT max(business_date) FROM b)
),
c AS (SELECT from_month, from_bucket, to_state, CAST(count(*) AS BIGINT) AS loans FROM pairs GROUP BY ALL)
SELECT *, 100.0 * loans / sum(loans) OVER (PARTITION BY from_month, from_bucket) AS share_pct FROM c
