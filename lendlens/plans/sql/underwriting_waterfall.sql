-- Customers stopped at, entering and remaining after each ordered underwriting check.
WITH r AS (
    SELECT list_name, strftime(business_date, '%Y-%m') AS month, customer_id,
           TRY_CAST(substr(waterfall_failure_step, 1, 2) AS BIGINT) AS step_number,
           substr(waterfall_failure_step, strpos(waterfall_failure_step, '. ') + 2) AS step_label
    FROM eligibility_lists
),
labels AS (SELECT list_name, month, step_number, min(step_label) AS step_label FROM r
           WHERE step_number IS NOT NULL GROUP BY ALL),
cust AS (SELECT list_name, month, customer_id, max(step_number) AS step_number FROM r
         WHERE step_number IS NOT NULL GROUP BY ALL),
s AS (SELECT list_name, month, step_number, CAST(count(*) AS BIGINT) AS customers_stopped FROM cust GROUP BY ALL)
SELECT s.list_name, s.month, s.step_number, l.step_label, s.customers_stopped,
       CAST(sum(s.customers_stopped) OVER (PARTITION BY s.list_name, s.month ORDER BY s.step_number DESC
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS customers_entering,
       CAST(sum(s.customers_stopped) OVER (PARTITION BY s.list_name, s.month ORDER BY s.step_number DESC
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - s.customers_stopped
            AS BIGINT) AS customers_remaining
FROM s JOIN labels l USING (list_name, month, step_number)
