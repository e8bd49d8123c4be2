-- Per facility type at each facility's latest snapshot.
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY facility_reference ORDER BY business_date DESC) AS r
                          FROM (SELECT DISTINCT * FROM loan_facilities)) WHERE r = 1)
SELECT facility_type, CAST(count(*) AS BIGINT) AS facilities, avg(CAST(plafond AS DOUBLE)) AS mean_plafond,
       avg(CAST(plafond - unused_amount AS DOUBLE)) AS mean_used,
       CAST(count(*) FILTER (WHERE status = 'ACTIVE') AS BIGINT) AS active,
       avg(CAST(maturity_date - start_date AS DOUBLE)) AS mean_tenor_days,
       avg(CAST(maturity_date - start_date AS DOUBLE)) / 30.0 AS mean_tenor_months
FROM f GROUP BY 1
