-- Per person: sorted system records, first onboarding date, number of systems and latest total balance.
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_number, customer_id ORDER BY business_date DESC) AS r
                          FROM (SELECT DISTINCT * FROM bank_customers WHERE id_number IS NOT NULL)) WHERE r = 1)
SELECT id_number,
       list({'customer_source': customer_source, 'customer_id': customer_id, 'customer_start_date': customer_start_date}
            ORDER BY customer_start_date, customer_source, customer_id) AS records,
       min(customer_start_date) AS first_start_date, CAST(count(DISTINCT customer_source) AS BIGINT) AS systems,
       sum(total_balance) AS total_balance
FROM l GROUP BY 1
