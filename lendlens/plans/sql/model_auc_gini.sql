-- ROC AUC by the rank-sum formula (ties count one half) and Gini per run and split.
WITH u AS (SELECT DISTINCT * FROM model_scores),
parts AS (SELECT *, string_split(primary_key, '|') AS p, COALESCE(split_tagging, 'production') AS split FROM u),
kept AS (
    SELECT model_run, split AS split_tagging, scores, flag_takeup FROM parts
    WHERE primary_key IS NOT NULL AND len(p) >= 3 AND NOT list_contains(p, '')
      AND regexp_full_match(p[3], '[0-9]{4}-(0[1-9]|1[0-2])') AND split IN ('train', 'test', 'oot', 'production')
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_run, split_tagging ORDER BY scores) AS r,
           count(*) OVER (PARTITION BY model_run, split_tagging, scores) AS ties
    FROM kept WHERE flag_takeup IN (0, 1) AND scores IS NOT NULL
),
agg AS (
    SELECT model_run, split_tagging,
           CAST(count(*) FILTER (WHERE flag_takeup = 1) AS BIGINT) AS positives,
           CAST(count(*) FILTER (WHERE flag_takeup = 0) AS BIGINT) AS negatives,
           sum(CASE WHEN flag_takeup = 1 THEN r + (ties - 1) / 2.0 END) AS rank_sum
    FROM ranked GROUP BY ALL
)
SELECT model_run, split_tagging, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN (rank_sum - positives * (positives + 1) / 2.0) / (positives * negatives) END AS auc,
       CASE WHEN positives > 0 AND negatives > 0
            THEN 2 * (rank_sum - positives * (positives + 1) / 2.0) / (positives * negatives) - 1 END AS gini
FROM agg
