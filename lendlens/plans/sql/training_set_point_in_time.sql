-- Labels of the previous run joined to behaviour of the month before their period.
WITH u AS (SELECT DISTINCT * FROM model_scores),
parts AS (SELECT *, string_split(primary_key, '|') AS p, COALESCE(split_tagging, 'production') AS split FROM u),
unified AS (
    SELECT p[1] AS customer_id, p[2] AS application_id, CAST(strptime(p[3] || '-01', '%Y-%m-%d') AS DATE) AS period,
           model_run, split AS split_tagging, flag_takeup, scores, scores_bin
    FROM parts
    WHERE primary_key IS NOT NULL AND len(p) >= 3 AND NOT list_contains(p, '')
      AND regexp_full_match(p[3], '[0-9]{4}-(0[1-9]|1[0-2])') AND split IN ('train', 'test', 'oot', 'production')
),
lab AS (SELECT customer_id, period, flag_takeup, split_tagging FROM unified WHERE model_run = 'propensity_iter4'),
tx AS (SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS m, CAST(count(*) AS BIGINT) AS txn_count,
              sum(transaction_amount) AS txn_amount FROM (SELECT DISTINCT * FROM bank_transactions) GROUP BY ALL),
se AS (SELECT customer_id, CAST(date_trunc('month', timezone('UTC', event_time)) AS DATE) AS m,
              CAST(count(DISTINCT session_id) AS BIGINT) AS sessions FROM app_events WHERE customer_id IS NOT NULL GROUP BY ALL),
bal AS (SELECT DISTINCT * FROM account_balances),
ld AS (SELECT CAST(date_trunc('month', full_date) AS DATE) AS m, max(full_date) AS d FROM bal GROUP BY 1),
eb AS (SELECT b.customer_id, ld.m, sum(b.total_balance) AS end_balance FROM bal b JOIN ld ON b.full_date = ld.d
       WHERE b.currency_code = 'IDR' GROUP BY ALL)
SELECT l.customer_id, l.period, l.flag_takeup, l.split_tagging, tx.txn_count, tx.txn_amount, se.sessions, eb.end_balance
FROM lab l
LEFT JOIN tx ON tx.customer_id = l.customer_id AND tx.m = CAST(l.period - INTERVAL 1 MONTH AS DATE)
LEFT JOIN se ON se.customer_id = l.customer_id AND se.m = CAST(l.period - INTERVAL 1 MONTH AS DATE)
LEFT JOIN eb ON eb.customer_id = l.customer_id AND eb.m = CAST(l.period - INTERVAL 1 MONTH AS DATE)
