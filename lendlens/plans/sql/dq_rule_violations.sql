-- Row rules of the vintage panel: rows checked and violations.
WITH v AS (SELECT DISTINCT * FROM loan_vintage),
r AS (
    SELECT 'balance_sign' AS rule, outstanding_balance IS NOT NULL AS checked, outstanding_balance <= 0 AS ok FROM v
    UNION ALL SELECT 'dates_ordered',
        facility_start_date IS NOT NULL AND start_date IS NOT NULL AND maturity_date IS NOT NULL,
        facility_start_date <= start_date AND start_date <= maturity_date FROM v
    UNION ALL SELECT 'due_after_start', first_due_date IS NOT NULL AND start_date IS NOT NULL,
        first_due_date > start_date FROM v
    UNION ALL SELECT 'closed_fields', loan_status IS NOT NULL, (loan_status = 'CLOSED') = (closed_date IS NOT NULL) FROM v
    UNION ALL SELECT 'wo_fields', loan_status IS NOT NULL, loan_status <> 'WO' OR writeoff_date IS NOT NULL FROM v
    UNION ALL SELECT 'mob_matches', mob IS NOT NULL AND start_date IS NOT NULL AND business_date IS NOT NULL,
        mob = (year(business_date) - year(start_date)) * 12 + month(business_date) - month(start_date) FROM v
)
SELECT rule, CAST(count(*) FILTER (WHERE checked) AS BIGINT) AS rows_checked,
       CAST(count(*) FILTER (WHERE checked AND NOT ok) AS BIGINT) AS violations,
       100.0 * count(*) FILTER (WHERE checked AND NOT ok) / NULLIF(count(*) FILTER (WHERE checked), 0) AS pct
FROM r GROUP BY rule
