-- Month-end to next month-end transitions of active loans per deal type, with the balance that moved.
WITH vint AS (
    SELECT * FROM loan_vintage WHERE business_date = last_day(business_date)
    QUALIFY row_number() OVER (PARTITION BY deal_reference, business_date ORDER BY loaded_at DESC) = 1
),
b AS (SELECT *, CAST(least(7, ceil(greatest(COALESCE(dpd, 0), 0) / 30.0)) AS BIGINT) AS bucket FROM vint),
c AS (
    SELECT strftime(f.business_date, '%Y-%m') AS from_month, f.deal_type, f.bucket AS from_bucket,
           CASE WHEN t.deal_reference IS NULL THEN 'exit' WHEN t.loan_status = 'WO' THEN 'WO'
                WHEN t.loan_status = 'CLOSED' THEN 'closed' ELSE CAST(t.bucket AS VARCHAR) END AS to_state,
           count(*) AS loans, -sum(f.outstanding_balance) AS balance
    FROM b f LEFT JOIN b t ON t.deal_reference = f.deal_reference AND t.business_date = last_day(f.business_date + INTERVAL 1 MONTH)
    WHERE f.loan_status = 'ACTIVE' AND f.business_date < (SELECT max(business_date) FROM b)
    GROUP BY ALL
)
SELECT from_month, deal_type, from_bucket, to_state, loans,
       100.0 * loans / sum(loans) OVER (PARTITION BY from_month, deal_type, from_bucket) AS share_pct, balance
FROM c
