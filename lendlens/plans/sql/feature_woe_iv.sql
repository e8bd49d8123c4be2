-- WoE per bin and IV per feature, each feature binned at its own nearest-rank deciles.
WITH r AS (SELECT *, flag_takeup = 1 AS bad FROM model_scores WHERE model_run = 'propensity_iter4'),
l AS (
    SELECT 'f_txn_cnt_1m' AS feature, f_txn_cnt_1m AS value, bad FROM r
    UNION ALL SELECT 'f_avg_balance_3m' AS feature, f_avg_balance_3m AS value, bad FROM r
    UNION ALL SELECT 'f_days_since_last_txn' AS feature, f_days_since_last_txn AS value, bad FROM r
    UNION ALL SELECT 'f_app_sessions_1m' AS feature, f_app_sessions_1m AS value, bad FROM r
    UNION ALL SELECT 'f_prev_offers_not_taken' AS feature, f_prev_offers_not_taken AS value, bad FROM r
    UNION ALL SELECT 'f_limit_utilization' AS feature, f_limit_utilization AS value, bad FROM r
    UNION ALL SELECT 'f_age_years' AS feature, f_age_years AS value, bad FROM r
    UNION ALL SELECT 'f_tenure_months' AS feature, f_tenure_months AS value, bad FROM r
),
c AS (SELECT feature, value, count(*) OVER (PARTITION BY feature ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             count(*) OVER (PARTITION BY feature) AS n
      FROM l WHERE value IS NOT NULL),
e AS (SELECT feature, list_sort(list(DISTINCT e)) AS edges FROM (
        SELECT feature, k, min(value) AS e FROM c, range(1, 10) t(k) WHERE cum * 10 >= k * n GROUP BY ALL) GROUP BY 1),
b AS (SELECT l.feature, l.bad, l.value, COALESCE(e.edges, []::DOUBLE[]) AS edges,
             len(list_filter(COALESCE(e.edges, []::DOUBLE[]), lambda x: x < l.value)) AS idx
      FROM l LEFT JOIN e USING (feature)),
lab AS (SELECT feature, bad,
               CASE WHEN value IS NULL THEN 'Missing'
                    ELSE '(' || CASE WHEN idx = 0 THEN '-inf' ELSE
                             CASE WHEN edges[idx] = floor(edges[idx]) THEN CAST(CAST(edges[idx] AS BIGINT) AS VARCHAR)
                                  ELSE CAST(edges[idx] AS VARCHAR) END END || ', ' ||
                         CASE WHEN idx >= len(edges) THEN 'inf)' ELSE
                             CASE WHEN edges[idx + 1] = floor(edges[idx + 1]) THEN CAST(CAST(edges[idx + 1] AS BIGINT) AS VARCHAR)
                                  ELSE CAST(edges[idx + 1] AS VARCHAR) END || ']' END END AS bin
        FROM b),
cnt AS (SELECT feature, bin, CAST(count(*) FILTER (WHERE NOT bad) AS BIGINT) AS good,
               CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS bad FROM lab GROUP BY ALL),
p AS (SELECT *, good / sum(good) OVER (PARTITION BY feature) AS pg, bad / sum(bad) OVER (PARTITION BY feature) AS pb FROM cnt),
w AS (SELECT *, CASE WHEN pg > 0 AND pb > 0 THEN ln(pg / pb) END AS woe FROM p),
v AS (SELECT *, (pg - pb) * woe AS iv_part FROM w),
iv AS (SELECT *, COALESCE(sum(iv_part) OVER (PARTITION BY feature), 0) AS iv FROM v)
SELECT feature, bin, good, bad, woe, iv_part, iv,
       CASE WHEN iv < 0.02 THEN 'useless' WHEN iv < 0.1 THEN 'weak' WHEN iv < 0.3 THEN 'medium'
            WHEN iv < 0.5 THEN 'strong' ELSE 'very strong' END AS power
FROM iv
