-- Order in which people joined the systems: persons, mean balance, mean days from first to last join.
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_number, customer_id ORDER BY business_date DESC) AS r
                          FROM (SELECT DISTINCT * FROM bank_customers WHERE id_number IS NOT NULL)) WHERE r = 1),
p AS (SELECT id_number,
             array_to_string(list(customer_source ORDER BY customer_start_date, customer_source, customer_id), ' > ') AS path,
             sum(total_balance) AS bal, max(customer_start_date) - min(customer_start_date) AS span
      FROM l GROUP BY 1)
SELECT path, CAST(count(*) AS BIGINT) AS persons, avg(CAST(bal AS DOUBLE)) AS mean_balance,
       avg(CAST(span AS DOUBLE)) AS mean_days_first_to_last
FROM p GROUP BY 1
