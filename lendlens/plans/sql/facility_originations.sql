-- Month-on-book-zero drawdowns per customer, deal type and facility start.
WITH vint AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_reference, business_date ORDER BY loaded_at DESC) AS rn
        FROM loan_vintage) WHERE rn = 1
)
SELECT lfs_customer_id, deal_type, facility_start_date,
       max(plafond_facility) AS plafond_facility, sum(plafond) AS plafond, -sum(outstanding_balance) AS outstanding,
       round(sum(plafond) / NULLIF(max(plafond_facility), 0), 2)::DOUBLE AS util_first
FROM vint
WHERE mob = 0 AND facility_start_date >= DATE '2025-01-01'
GROUP BY ALL
