-- Write-offs per facility in their own month, signs flipped, with lifetime totals.
WITH vint AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_reference, business_date ORDER BY loaded_at DESC) AS rn
        FROM loan_vintage) WHERE rn = 1 AND writeoff_date IS NOT NULL
),
monthly AS (
    SELECT facility_reference, strftime(writeoff_date, '%Y-%m') AS wo_month,
           CAST(count(DISTINCT deal_reference) AS BIGINT) AS wo_count,
           -sum(principal_wo) AS principal, -sum(interest_wo) AS interest,
           sum(COALESCE(ytd_recovery, 0)) AS recovery
    FROM vint WHERE date_trunc('month', business_date) = date_trunc('month', writeoff_date)
    GROUP BY ALL
),
latest AS (
    SELECT facility_reference, ytd_recovery FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_reference ORDER BY business_date DESC) AS r FROM vint)
    WHERE r = 1
),
life_rec AS (SELECT facility_reference, sum(COALESCE(ytd_recovery, 0)) AS lifetime_recovery FROM latest GROUP BY 1),
life_amt AS (SELECT facility_reference, sum(principal + interest) AS lifetime_wo_amount FROM monthly GROUP BY 1)
SELECT m.facility_reference, m.wo_month, m.wo_count, m.principal, m.interest, m.principal + m.interest AS wo_amount,
       m.recovery, a.lifetime_wo_amount, r.lifetime_recovery, COALESCE(r.lifetime_recovery > 0, false) AS has_recovery
FROM monthly m LEFT JOIN life_amt a USING (facility_reference) LEFT JOIN life_rec r USING (facility_reference)
