-- Rows, bad, good, share and bad rate per right-closed bin of the monthly transaction count.
WITH r AS (SELECT flag_takeup = 1 AS bad, CASE WHEN f_txn_cnt_1m IS NULL THEN 'Missing' WHEN f_txn_cnt_1m <= 0 THEN '(-inf, 0]'
                  WHEN f_txn_cnt_1m <= 5 THEN '(0, 5]' WHEN f_txn_cnt_1m <= 10 THEN '(5, 10]'
                  WHEN f_txn_cnt_1m <= 20 THEN '(10, 20]' ELSE '(20, inf)' END AS bin
           FROM model_scores WHERE model_run = 'propensity_iter4'),
a AS (SELECT bin, CAST(count(*) AS BIGINT) AS rows_in_bin, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS bad FROM r GROUP BY 1)
SELECT bin, rows_in_bin, bad, rows_in_bin - bad AS good, 100.0 * rows_in_bin / sum(rows_in_bin) OVER () AS share_pct,
       100.0 * bad / rows_in_bin AS bad_rate_pct
FROM a
