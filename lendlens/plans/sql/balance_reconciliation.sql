-- Rupiah savings accounts: balance change 2025-12-22 to 2025-12-31 against net posted transactions.
WITH b AS (
    SELECT DISTINCT * FROM account_balances
    WHERE account_type = 'SAVINGS' AND currency_code = 'IDR' AND full_date IN (DATE '2025-12-22', DATE '2025-12-31')
),
acc AS (
    SELECT account_number,
           sum(total_balance) FILTER (WHERE full_date = DATE '2025-12-22') AS start_balance,
           sum(total_balance) FILTER (WHERE full_date = DATE '2025-12-31') AS end_balance
    FROM b GROUP BY 1
),
t AS (
    SELECT account_number,
           sum(CASE WHEN upper(debit_credit_flag) = 'C' THEN transaction_amount
                    WHEN upper(debit_credit_flag) = 'D' THEN -transaction_amount END) AS net
    FROM bank_transactions
    WHERE transaction_date > DATE '2025-12-22' AND transaction_date <= DATE '2025-12-31' GROUP BY 1
)
SELECT a.account_number, a.start_balance, a.end_balance,
       COALESCE(a.end_balance, 0) - COALESCE(a.start_balance, 0) AS balance_change,
       COALESCE(t.net, 0) AS net_txn,
       COALESCE(a.end_balance, 0) - COALESCE(a.start_balance, 0) - COALESCE(t.net, 0) AS difference,
       COALESCE(a.end_balance, 0) - COALESCE(a.start_balance, 0) - COALESCE(t.net, 0) = 0 AS matched
FROM acc a LEFT JOIN t USING (account_number)
