-- People onboarded per month by the number of core systems they joined in it.
WITH r AS (
    SELECT DISTINCT strftime(business_date, '%Y-%m') AS m, id_number, customer_source, customer_id
    FROM bank_customers
    WHERE business_date = last_day(business_date) AND customer_status = 'ACTIVE' AND id_number IS NOT NULL
      AND strftime(customer_start_date, '%Y-%m') = strftime(business_date, '%Y-%m')
),
p AS (SELECT m, id_number, count(DISTINCT customer_source) AS systems FROM r GROUP BY 1, 2),
t AS (SELECT m, count(*) AS everyone FROM p GROUP BY 1)
SELECT r.m AS onboarding_month, systems, count(DISTINCT r.id_number) AS persons, count(DISTINCT customer_id) AS customer_records,
       100.0 * count(DISTINCT r.id_number) / any_value(everyone) AS share_pct
FROM r JOIN p USING (m, id_number) JOIN t ON t.m = r.m
GROUP BY 1, 2
