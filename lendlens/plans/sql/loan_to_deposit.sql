-- Active loan balance over rupiah savings and time deposits on dates in both tables.
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY deal_reference, business_date ORDER BY loaded_at DESC) AS rn
                          FROM loan_vintage) WHERE rn = 1),
d AS (SELECT DISTINCT business_date AS date FROM v INTERSECT SELECT DISTINCT full_date FROM account_balances),
l AS (SELECT business_date AS date, -sum(outstanding_balance) AS loans FROM v WHERE loan_status = 'ACTIVE' GROUP BY 1),
dep AS (SELECT full_date AS date, sum(total_balance) AS deposits FROM (SELECT DISTINCT * FROM account_balances)
        WHERE account_type IN ('SAVINGS', 'TIME_DEPOSIT') AND currency_code = 'IDR' GROUP BY 1)
SELECT d.date, l.loans, dep.deposits,
       100.0 * CAST(l.loans AS DOUBLE) / NULLIF(CAST(dep.deposits AS DOUBLE), 0) AS ldr_pct
FROM d LEFT JOIN l USING (date) LEFT JOIN dep USING (date)
