-- Savings accounts on 2025-12-31 per currency with shares and multi-currency holders.
WITH r AS (SELECT DISTINCT * FROM account_balances WHERE full_date = DATE '2025-12-31' AND account_type = 'SAVINGS'),
held AS (SELECT customer_id, list_sort(list(DISTINCT currency_code)) AS cur FROM r GROUP BY 1),
pc AS (SELECT currency_code, CAST(count(DISTINCT account_number) AS BIGINT) AS accounts,
              CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, sum(total_balance) AS balance FROM r GROUP BY 1),
multi AS (SELECT c AS currency_code, count(*) AS n, list_sort(list_distinct(flatten(list(cur)))) AS codes
          FROM (SELECT customer_id, cur, unnest(cur) AS c FROM held WHERE len(cur) >= 2) GROUP BY 1)
SELECT pc.currency_code, pc.accounts, pc.customers, pc.balance,
       100.0 * pc.accounts / sum(pc.accounts) OVER () AS account_share_pct,
       CAST(COALESCE(multi.n, 0) AS BIGINT) AS multi_currency_customers,
       array_to_string(multi.codes[1:5], ',') AS currencies_listed
FROM pc LEFT JOIN multi USING (currency_code)
