-- Accounts, customers and positive balances per account type and system on 2025-12-31, with totals.
WITH r AS (SELECT DISTINCT * FROM account_balances WHERE full_date = DATE '2025-12-31')
SELECT COALESCE(account_type, 'ALL') AS account_type, COALESCE(customer_source, 'ALL') AS customer_source,
       CAST(count(DISTINCT account_number) AS BIGINT) AS accounts, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       COALESCE(sum(total_balance) FILTER (WHERE total_balance > 0), 0) AS positive_balance
FROM r GROUP BY CUBE (account_type, customer_source)
