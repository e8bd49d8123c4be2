-- Per facility and date: active loans, newest active start, accounts ever, worst DPD and balances past thresholds.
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
firsts AS (SELECT facility_reference, deal_reference, min(business_date) AS fd FROM rows GROUP BY ALL),
agg AS (
    SELECT facility_reference, business_date,
           CAST(count(*) FILTER (WHERE loan_status = 'ACTIVE') AS BIGINT) AS active_loans,
           max(start_date) FILTER (WHERE loan_status = 'ACTIVE') AS latest_active_start,
           max(d) AS worst_dpd, max(dpd_ever) AS worst_dpd_ever,
           sum(CASE WHEN d > 0 THEN bal ELSE 0 END) AS bal_0dpd, sum(CASE WHEN d > 3 THEN bal ELSE 0 END) AS bal_3dpd,
           sum(CASE WHEN d > 10 THEN bal ELSE 0 END) AS bal_10dpd, sum(CASE WHEN d > 30 THEN bal ELSE 0 END) AS bal_30dpd,
           sum(CASE WHEN dpd_ever > 0 THEN bal ELSE 0 END) AS bal_0dpd_ever,
           sum(CASE WHEN dpd_ever > 3 THEN bal ELSE 0 END) AS bal_3dpd_ever,
           sum(CASE WHEN dpd_ever > 10 THEN bal ELSE 0 END) AS bal_10dpd_ever,
           sum(CASE WHEN dpd_ever > 30 THEN bal ELSE 0 END) AS bal_30dpd_ever
    FROM rows GROUP BY ALL
)
SELECT a.facility_reference, a.business_date, a.active_loans, a.latest_active_start,
       CAST((SELECT count(*) FROM firsts f WHERE f.facility_reference = a.facility_reference AND f.fd <= a.business_date)
            AS BIGINT) AS accounts_ever,
       a.worst_dpd, a.worst_dpd_ever, a.bal_0dpd, a.bal_3dpd, a.bal_10dpd, a.bal_30dpd,
       a.bal_0dpd_ever, a.bal_3dpd_ever, a.bal_10dpd_ever, a.bal_30dpd_ever
FROM agg a
