-- Per lending customer: loans by status, limit statistics, outstanding, facility utilisation and worst DPD.
WITH vint AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_reference, business_date ORDER BY loaded_at DESC) AS rn
        FROM loan_vintage) WHERE rn = 1
),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY deal_reference ORDER BY business_date DESC, loaded_at DESC) AS r
                          FROM vint) WHERE r = 1),
pc AS (SELECT lfs_customer_id, CAST(count(*) AS BIGINT) AS loans,
              CAST(count(*) FILTER (WHERE loan_status = 'ACTIVE') AS BIGINT) AS active_loans,
              CAST(count(*) FILTER (WHERE loan_status = 'CLOSED') AS BIGINT) AS closed_loans,
              CAST(count(*) FILTER (WHERE loan_status = 'WO') AS BIGINT) AS wo_loans,
              min(plafond) AS min_plafond, max(plafond) AS max_plafond, avg(CAST(plafond AS DOUBLE)) AS mean_plafond,
              sum(plafond) AS sum_plafond, -sum(outstanding_balance) AS outstanding
       FROM latest GROUP BY 1),
w AS (SELECT lfs_customer_id, max(dpd) AS worst_dpd_ever FROM vint GROUP BY 1),
fl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY facility_reference ORDER BY business_date DESC) AS r
                      FROM (SELECT DISTINCT facility_reference, cif, business_date, plafond FROM loan_facilities)) WHERE r = 1),
lim AS (SELECT cif AS lfs_customer_id, sum(plafond) AS facility_limit FROM fl GROUP BY 1)
SELECT pc.*, lim.facility_limit,
       CAST(pc.outstanding AS DOUBLE) / NULLIF(CAST(lim.facility_limit AS DOUBLE), 0) AS utilisation, w.worst_dpd_ever
FROM pc LEFT JOIN lim USING (lfs_customer_id) LEFT JOIN w USING (lfs_customer_id)
