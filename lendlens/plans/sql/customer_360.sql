-- One row per retail customer: accounts, rupiah and time-deposit balances on the latest date, debits and credits.
WITH base AS (SELECT DISTINCT customer_id FROM bank_customers WHERE customer_source = 'RETAIL_APP'),
bal AS (SELECT DISTINCT * FROM account_balances),
acc AS (SELECT customer_id, count(DISTINCT account_number) AS accounts FROM bal GROUP BY 1),
lat AS (SELECT customer_id,
               sum(total_balance) FILTER (WHERE currency_code = 'IDR') AS idr_balance,
               sum(total_balance) FILTER (WHERE account_type = 'TIME_DEPOSIT') AS deposit_balance
        FROM bal WHERE full_date = (SELECT max(full_date) FROM bal) GROUP BY 1),
t AS (SELECT customer_id,
             count(*) FILTER (WHERE upper(debit_credit_flag) = 'D') AS debit_count,
             sum(transaction_amount) FILTER (WHERE upper(debit_credit_flag) = 'D') AS debit_amount,
             count(*) FILTER (WHERE upper(debit_credit_flag) = 'C') AS credit_count,
             sum(transaction_amount) FILTER (WHERE upper(debit_credit_flag) = 'C') AS credit_amount
      FROM bank_transactions GROUP BY 1)
SELECT b.customer_id, CAST(COALESCE(acc.accounts, 0) AS BIGINT) AS accounts, lat.idr_balance, lat.deposit_balance,
       CAST(COALESCE(t.debit_count, 0) AS BIGINT) AS debit_count, t.debit_amount,
       CAST(COALESCE(t.credit_count, 0) AS BIGINT) AS credit_count, t.credit_amount
FROM base b LEFT JOIN acc USING (customer_id) LEFT JOIN lat USING (customer_id) LEFT JOIN t USING (customer_id)
