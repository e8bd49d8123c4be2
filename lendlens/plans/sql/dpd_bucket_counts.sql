-- Active loans and balances per date, DPD bucket and collectability grade.
WITH vint AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_reference, business_date ORDER BY loaded_at DESC) AS rn
        FROM loan_vintage) WHERE rn = 1
),
rows AS (
    SELECT business_date, deal_reference, outstanding_balance, COALESCE(dpd, 0) AS d FROM vint
    WHERE loan_status = 'ACTIVE'
)
SELECT business_date,
       CAST(CASE WHEN d <= 0 THEN 0 WHEN d <= 30 THEN 1 WHEN d <= 60 THEN 2 WHEN d <= 90 THEN 3
                 WHEN d <= 120 THEN 4 WHEN d <= 150 THEN 5 WHEN d <= 180 THEN 6 ELSE 7 END AS BIGINT) AS dpd_bucket,
       CAST(CASE WHEN d <= 0 THEN 1 WHEN d <= 90 THEN 2 WHEN d <= 120 THEN 3 WHEN d <= 150 THEN 4 ELSE 5 END
            AS BIGINT) AS collect_grade,
       CAST(count(DISTINCT deal_reference) AS BIGINT) AS loans,
       -sum(outstanding_balance) AS balance
FROM rows GROUP BY ALL
