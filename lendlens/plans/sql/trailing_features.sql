-- Trailing 1, 3 and 6 month transaction features per customer at 2026-01-01.
WITH t AS (SELECT * FROM bank_transactions WHERE transaction_date < DATE '2026-01-01')
SELECT customer_id,
       CAST(count(*) FILTER (WHERE transaction_date >= DATE '2025-12-01') AS BIGINT) AS txn_count_1m,
       sum(transaction_amount) FILTER (WHERE transaction_date >= DATE '2025-12-01') AS txn_sum_1m,
       CAST(count(*) FILTER (WHERE transaction_date >= DATE '2025-10-01') AS BIGINT) AS txn_count_3m,
       sum(transaction_amount) FILTER (WHERE transaction_date >= DATE '2025-10-01') AS txn_sum_3m,
       avg(CAST(transaction_amount AS DOUBLE)) FILTER (WHERE transaction_date >= DATE '2025-10-01') AS txn_mean_3m,
       min(transaction_amount) FILTER (WHERE transaction_date >= DATE '2025-10-01') AS txn_min_3m,
       stddev_samp(CAST(transaction_amount AS DOUBLE)) FILTER (WHERE transaction_date >= DATE '2025-10-01') AS txn_sd_3m,
       CAST(count(*) FILTER (WHERE transaction_date >= DATE '2025-07-01') AS BIGINT) AS txn_count_6m,
       sum(transaction_amount) FILTER (WHERE transaction_date >= DATE '2025-07-01') AS txn_sum_6m,
       CAST(count(*) FILTER (WHERE transaction_date >= DATE '2025-12-01') AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE transaction_date >= DATE '2025-07-01'), 0) AS ratio_1_6,
       CAST(DATE '2026-01-01' - max(transaction_date) AS BIGINT) AS days_since_last
FROM t GROUP BY customer_id
