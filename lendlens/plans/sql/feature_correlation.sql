-- Pearson correlation of every ordered pair of model columns over pairwise-complete rows.
WITH l AS (
    SELECT 'f_txn_cnt_1m' AS a, 'f_txn_cnt_1m' AS b, CAST(f_txn_cnt_1m AS DOUBLE) AS x, CAST(f_txn_cnt_1m AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_txn_cnt_1m' AS a, 'f_avg_balance_3m' AS b, CAST(f_txn_cnt_1m AS DOUBLE) AS x, CAST(f_avg_balance_3m AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_txn_cnt_1m' AS a, 'f_days_since_last_txn' AS b, CAST(f_txn_cnt_1m AS DOUBLE) AS x, CAST(f_days_since_last_txn AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_txn_cnt_1m' AS a, 'f_app_sessions_1m' AS b, CAST(f_txn_cnt_1m AS DOUBLE) AS x, CAST(f_app_sessions_1m AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_txn_cnt_1m' AS a, 'f_prev_offers_not_taken' AS b, CAST(f_txn_cnt_1m AS DOUBLE) AS x, CAST(f_prev_offers_not_taken AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_txn_cnt_1m' AS a, 'f_limit_utilization' AS b, CAST(f_txn_cnt_1m AS DOUBLE) AS x, CAST(f_limit_utilization AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_txn_cnt_1m' AS a, 'f_age_years' AS b, CAST(f_txn_cnt_1m AS DOUBLE) AS x, CAST(f_age_years AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_txn_cnt_1m' AS a, 'f_tenure_months' AS b, CAST(f_txn_cnt_1m AS DOUBLE) AS x, CAST(f_tenure_months AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_txn_cnt_1m' AS a, 'scores' AS b, CAST(f_txn_cnt_1m AS DOUBLE) AS x, CAST(scores AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_txn_cnt_1m' AS a, 'flag_takeup' AS b, CAST(f_txn_cnt_1m AS DOUBLE) AS x, CAST(flag_takeup AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_avg_balance_3m' AS a, 'f_avg_balance_3m' AS b, CAST(f_avg_balance_3m AS DOUBLE) AS x, CAST(f_avg_balance_3m AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_avg_balance_3m' AS a, 'f_days_since_last_txn' AS b, CAST(f_avg_balance_3m AS DOUBLE) AS x, CAST(f_days_since_last_txn AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_avg_balance_3m' AS a, 'f_app_sessions_1m' AS b, CAST(f_avg_balance_3m AS DOUBLE) AS x, CAST(f_app_sessions_1m AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_avg_balance_3m' AS a, 'f_prev_offers_not_taken' AS b, CAST(f_avg_balance_3m AS DOUBLE) AS x, CAST(f_prev_offers_not_taken AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_avg_balance_3m' AS a, 'f_limit_utilization' AS b, CAST(f_avg_balance_3m AS DOUBLE) AS x, CAST(f_limit_utilization AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_avg_balance_3m' AS a, 'f_age_years' AS b, CAST(f_avg_balance_3m AS DOUBLE) AS x, CAST(f_age_years AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_avg_balance_3m' AS a, 'f_tenure_months' AS b, CAST(f_avg_balance_3m AS DOUBLE) AS x, CAST(f_tenure_months AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_avg_balance_3m' AS a, 'scores' AS b, CAST(f_avg_balance_3m AS DOUBLE) AS x, CAST(scores AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_avg_balance_3m' AS a, 'flag_takeup' AS b, CAST(f_avg_balance_3m AS DOUBLE) AS x, CAST(flag_takeup AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_days_since_last_txn' AS a, 'f_days_since_last_txn' AS b, CAST(f_days_since_last_txn AS DOUBLE) AS x, CAST(f_days_since_last_txn AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_days_since_last_txn' AS a, 'f_app_sessions_1m' AS b, CAST(f_days_since_last_txn AS DOUBLE) AS x, CAST(f_app_sessions_1m AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_days_since_last_txn' AS a, 'f_prev_offers_not_taken' AS b, CAST(f_days_since_last_txn AS DOUBLE) AS x, CAST(f_prev_offers_not_taken AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_days_since_last_txn' AS a, 'f_limit_utilization' AS b, CAST(f_days_since_last_txn AS DOUBLE) AS x, CAST(f_limit_utilization AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_days_since_last_txn' AS a, 'f_age_years' AS b, CAST(f_days_since_last_txn AS DOUBLE) AS x, CAST(f_age_years AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_days_since_last_txn' AS a, 'f_tenure_months' AS b, CAST(f_days_since_last_txn AS DOUBLE) AS x, CAST(f_tenure_months AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_days_since_last_txn' AS a, 'scores' AS b, CAST(f_days_since_last_txn AS DOUBLE) AS x, CAST(scores AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_days_since_last_txn' AS a, 'flag_takeup' AS b, CAST(f_days_since_last_txn AS DOUBLE) AS x, CAST(flag_takeup AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_app_sessions_1m' AS a, 'f_app_sessions_1m' AS b, CAST(f_app_sessions_1m AS DOUBLE) AS x, CAST(f_app_sessions_1m AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_app_sessions_1m' AS a, 'f_prev_offers_not_taken' AS b, CAST(f_app_sessions_1m AS DOUBLE) AS x, CAST(f_prev_offers_not_taken AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_app_sessions_1m' AS a, 'f_limit_utilization' AS b, CAST(f_app_sessions_1m AS DOUBLE) AS x, CAST(f_limit_utilization AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_app_sessions_1m' AS a, 'f_age_years' AS b, CAST(f_app_sessions_1m AS DOUBLE) AS x, CAST(f_age_years AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_app_sessions_1m' AS a, 'f_tenure_months' AS b, CAST(f_app_sessions_1m AS DOUBLE) AS x, CAST(f_tenure_months AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_app_sessions_1m' AS a, 'scores' AS b, CAST(f_app_sessions_1m AS DOUBLE) AS x, CAST(scores AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_app_sessions_1m' AS a, 'flag_takeup' AS b, CAST(f_app_sessions_1m AS DOUBLE) AS x, CAST(flag_takeup AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_prev_offers_not_taken' AS a, 'f_prev_offers_not_taken' AS b, CAST(f_prev_offers_not_taken AS DOUBLE) AS x, CAST(f_prev_offers_not_taken AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_prev_offers_not_taken' AS a, 'f_limit_utilization' AS b, CAST(f_prev_offers_not_taken AS DOUBLE) AS x, CAST(f_limit_utilization AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_prev_offers_not_taken' AS a, 'f_age_years' AS b, CAST(f_prev_offers_not_taken AS DOUBLE) AS x, CAST(f_age_years AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_prev_offers_not_taken' AS a, 'f_tenure_months' AS b, CAST(f_prev_offers_not_taken AS DOUBLE) AS x, CAST(f_tenure_months AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_prev_offers_not_taken' AS a, 'scores' AS b, CAST(f_prev_offers_not_taken AS DOUBLE) AS x, CAST(scores AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_prev_offers_not_taken' AS a, 'flag_takeup' AS b, CAST(f_prev_offers_not_taken AS DOUBLE) AS x, CAST(flag_takeup AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_limit_utilization' AS a, 'f_limit_utilization' AS b, CAST(f_limit_utilization AS DOUBLE) AS x, CAST(f_limit_utilization AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_limit_utilization' AS a, 'f_age_years' AS b, CAST(f_limit_utilization AS DOUBLE) AS x, CAST(f_age_years AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_limit_utilization' AS a, 'f_tenure_months' AS b, CAST(f_limit_utilization AS DOUBLE) AS x, CAST(f_tenure_months AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_limit_utilization' AS a, 'scores' AS b, CAST(f_limit_utilization AS DOUBLE) AS x, CAST(scores AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_limit_utilization' AS a, 'flag_takeup' AS b, CAST(f_limit_utilization AS DOUBLE) AS x, CAST(flag_takeup AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_age_years' AS a, 'f_age_years' AS b, CAST(f_age_years AS DOUBLE) AS x, CAST(f_age_years AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_age_years' AS a, 'f_tenure_months' AS b, CAST(f_age_years AS DOUBLE) AS x, CAST(f_tenure_months AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_age_years' AS a, 'scores' AS b, CAST(f_age_years AS DOUBLE) AS x, CAST(scores AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_age_years' AS a, 'flag_takeup' AS b, CAST(f_age_years AS DOUBLE) AS x, CAST(flag_takeup AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_tenure_months' AS a, 'f_tenure_months' AS b, CAST(f_tenure_months AS DOUBLE) AS x, CAST(f_tenure_months AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_tenure_months' AS a, 'scores' AS b, CAST(f_tenure_months AS DOUBLE) AS x, CAST(scores AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'f_tenure_months' AS a, 'flag_takeup' AS b, CAST(f_tenure_months AS DOUBLE) AS x, CAST(flag_takeup AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'scores' AS a, 'scores' AS b, CAST(scores AS DOUBLE) AS x, CAST(scores AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'scores' AS a, 'flag_takeup' AS b, CAST(scores AS DOUBLE) AS x, CAST(flag_takeup AS DOUBLE) AS y FROM model_scores
    UNION ALL SELECT 'flag_takeup' AS a, 'flag_takeup' AS b, CAST(flag_takeup AS DOUBLE) AS x, CAST(flag_takeup AS DOUBLE) AS y FROM model_scores
),
s AS (SELECT a, b, CAST(count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS BIGINT) AS n_pairs,
             covar_samp(x, y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS c,
             stddev_samp(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS sx,
             stddev_samp(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS sy
      FROM l GROUP BY ALL),
r AS (SELECT a, b, n_pairs,
             CASE WHEN n_pairs >= 2 AND sx * sy > 0 THEN CASE WHEN a = b THEN 1.0 ELSE greatest(-1.0, least(1.0, c / (sx * sy))) END
             END AS corr FROM s)
SELECT a AS feature_a, b AS feature_b, n_pairs, corr FROM r
UNION ALL
SELECT b, a, n_pairs, corr FROM r WHERE a <> b
