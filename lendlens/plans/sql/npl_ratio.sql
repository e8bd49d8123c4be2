-- Balance in collectability grades 3-5 over total active balance per date and deal type.
WITH vint AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_reference, business_date ORDER BY loaded_at DESC) AS rn
        FROM loan_vintage) WHERE rn = 1
),
rows AS (SELECT *, COALESCE(dpd, 0) > 90 AS npl FROM vint WHERE loan_status = 'ACTIVE')
SELECT business_date, deal_type, -sum(outstanding_balance) AS total_balance,
       COALESCE(-sum(outstanding_balance) FILTER (WHERE npl), 0) AS npl_balance,
       100.0 * CAST(COALESCE(-sum(outstanding_balance) FILTER (WHERE npl), 0) AS DOUBLE)
             / NULLIF(CAST(-sum(outstanding_balance) AS DOUBLE), 0) AS npl_ratio_pct,
       CAST(count(DISTINCT CASE WHEN npl THEN deal_reference END) AS BIGINT) AS npl_loans
FROM rows GROUP BY ALL
