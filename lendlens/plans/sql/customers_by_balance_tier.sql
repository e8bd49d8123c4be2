-- Active customers per core system and balance tier at the year's last snapshot.
WITH r AS (
    SELECT DISTINCT * FROM bank_customers WHERE business_date = DATE '2025-12-31' AND customer_status = 'ACTIVE'
),
t AS (
    SELECT *, CASE WHEN total_balance <= 0 THEN 'T00' WHEN total_balance < 100000 THEN 'T01' WHEN total_balance < 1000000 THEN 'T02'
                   WHEN total_balance < 10000000 THEN 'T03' WHEN total_balance < 100000000 THEN 'T04'
                   WHEN total_balance IS NOT NULL THEN 'T05' END AS balance_tier
    FROM r
),
s AS (SELECT customer_source, count(DISTINCT customer_id) AS active FROM r GROUP BY 1)
SELECT t.customer_source, balance_tier, count(DISTINCT customer_id) AS customers, sum(total_balance) AS balance,
       100.0 * count(DISTINCT customer_id) / any_value(active) AS share_pct
FROM t JOIN s ON s.customer_source IS NOT DISTINCT FROM t.customer_source
GROUP BY 1, 2
