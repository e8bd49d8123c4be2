-- Loan x date delinquency panel: worst DPD so far, threshold flags and balances, new or repeat borrower.
WITH vint AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_reference, business_date ORDER BY loaded_at DESC) AS rn
        FROM loan_vintage) WHERE rn = 1
),
rows AS (
    SELECT *, COALESCE(dpd, 0) AS d, -outstanding_balance AS bal,
           max(COALESCE(dpd, 0)) OVER (PARTITION BY deal_reference ORDER BY business_date
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dpd_ever
    FROM vint
),
fs AS (SELECT lfs_customer_id, min(start_date) AS s FROM rows GROUP BY 1)
SELECT deal_reference, business_date, lfs_customer_id, CAST(d AS BIGINT) AS dpd, CAST(dpd_ever AS BIGINT) AS dpd_ever,
       d >= 1 AS acct_1dpd, dpd_ever >= 1 AS acct_1dpd_ever, d >= 30 AS acct_30dpd, dpd_ever >= 30 AS acct_30dpd_ever,
       d >= 90 AS acct_90dpd, dpd_ever >= 90 AS acct_90dpd_ever,
       CASE WHEN d >= 1 THEN bal ELSE 0 END AS bal_1dpd, CASE WHEN d >= 30 THEN bal ELSE 0 END AS bal_30dpd,
       CASE WHEN d >= 90 THEN bal ELSE 0 END AS bal_90dpd,
       CASE WHEN start_date <= fs.s + INTERVAL 30 DAY THEN 'NEW' ELSE 'REPEAT' END AS borrower_type
FROM rows LEFT JOIN fs USING (lfs_customer_id)
