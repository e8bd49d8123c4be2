-- Per account and day: balance, previous recorded balance, change and days since onboarding.
WITH b AS (SELECT DISTINCT * FROM account_balances),
o AS (SELECT customer_id, min(customer_start_date) AS s FROM bank_customers GROUP BY 1)
SELECT b.account_number, b.full_date, b.customer_id, b.total_balance AS balance,
       lag(b.total_balance) OVER (PARTITION BY b.account_number ORDER BY b.full_date) AS prev_balance,
       b.total_balance - lag(b.total_balance) OVER (PARTITION BY b.account_number ORDER BY b.full_date) AS change,
       CAST(b.full_date - o.s AS BIGINT) AS days_since_onboarding
FROM b LEFT JOIN o USING (customer_id)
