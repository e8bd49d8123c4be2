-- Rows per expected month of 2025 in each snapshot table and score run.
WITH u AS (SELECT DISTINCT * FROM model_scores),
parts AS (SELECT *, string_split(primary_key, '|') AS p, COALESCE(split_tagging, 'production') AS split FROM u),
unified AS (
    SELECT p[1] AS customer_id, p[2] AS application_id, CAST(strptime(p[3] || '-01', '%Y-%m-%d') AS DATE) AS period,
           model_run, split AS split_tagging, flag_takeup, scores, scores_bin
    FROM parts
    WHERE primary_key IS NOT NULL AND len(p) >= 3 AND NOT list_contains(p, '')
      AND regexp_full_match(p[3], '[0-9]{4}-(0[1-9]|1[0-2])') AND split IN ('train', 'test', 'oot', 'production')
),
m AS (
    SELECT 'loan_offers' AS table_name, strftime(business_date, '%Y-%m') AS month FROM loan_offers
    UNION ALL SELECT 'bank_customers', strftime(business_date, '%Y-%m') FROM bank_customers
    UNION ALL SELECT 'loan_facilities', strftime(business_date, '%Y-%m') FROM loan_facilities
    UNION ALL SELECT 'loan_vintage', strftime(business_date, '%Y-%m') FROM loan_vintage
    UNION ALL SELECT 'account_balances', strftime(full_date, '%Y-%m') FROM account_balances
    UNION ALL SELECT 'model_scores:' || model_run, strftime(period, '%Y-%m') FROM unified
),
names AS (SELECT DISTINCT table_name FROM m
          UNION SELECT * FROM (VALUES ('loan_offers'), ('bank_customers'), ('loan_facilities'), ('loan_vintage'),
                                      ('account_balances')) t(table_name)),
months AS (SELECT strftime(make_date(2025, k, 1), '%Y-%m') AS month FROM range(1, 13) r(k)),
c AS (SELECT table_name, month, count(*) AS n FROM m GROUP BY ALL)
SELECT n.table_name, mo.month, CAST(COALESCE(c.n, 0) AS BIGINT) AS rows, COALESCE(c.n, 0) > 0 AS present
FROM names n CROSS JOIN months mo LEFT JOIN c ON c.table_name = n.table_name AND c.month = mo.month
