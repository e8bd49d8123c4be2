-- Cohort x month-on-book: size, loans observed, defaults (worst DPD so far over 30) and status counts.
WITH vint AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_reference, business_date ORDER BY loaded_at DESC) AS rn
        FROM loan_vintage) WHERE rn = 1
),
panel AS (
    SELECT deal_reference, mob, loan_status, strftime(start_date, '%Y-%m') AS cohort,
           max(COALESCE(dpd, 0)) OVER (PARTITION BY deal_reference ORDER BY business_date
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dpd_ever
    FROM vint
),
sizes AS (SELECT cohort, CAST(count(DISTINCT deal_reference) AS BIGINT) AS cohort_size FROM panel GROUP BY cohort),
per AS (
    SELECT cohort, mob, CAST(count(DISTINCT deal_reference) AS BIGINT) AS loans_observed,
           CAST(count(DISTINCT CASE WHEN dpd_ever > 30 THEN deal_reference END) AS BIGINT) AS defaulted,
           CAST(count(DISTINCT CASE WHEN loan_status = 'ACTIVE' THEN deal_reference END) AS BIGINT) AS active,
           CAST(count(DISTINCT CASE WHEN loan_status = 'CLOSED' THEN deal_reference END) AS BIGINT) AS paid,
           CAST(count(DISTINCT CASE WHEN loan_status = 'WO' THEN deal_reference END) AS BIGINT) AS written_off
    FROM panel GROUP BY ALL
)
SELECT p.cohort, p.mob, s.cohort_size, p.loans_observed, p.defaulted,
       100.0 * p.defaulted / s.cohort_size AS default_rate_pct, p.active, p.paid, p.written_off
FROM per p JOIN sizes s USING (cohort)
