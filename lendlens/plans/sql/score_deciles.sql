-- Deciles per run from nearest-rank edges of the training rows (all rows when a run has none).
WITH u AS (SELECT DISTINCT * FROM model_scores),
parts AS (SELECT *, string_split(primary_key, '|') AS p, COALESCE(split_tagging, 'production') AS split FROM u),
unified AS (
    SELECT p[1] AS customer_id, p[2] AS application_id, CAST(strptime(p[3] || '-01', '%Y-%m-%d') AS DATE) AS period,
           model_run, split AS split_tagging, flag_takeup, scores, scores_bin
    FROM parts
    WHERE primary_key IS NOT NULL AND len(p) >= 3 AND NOT list_contains(p, '')
      AND regexp_full_match(p[3], '[0-9]{4}-(0[1-9]|1[0-2])') AND split IN ('train', 'test', 'oot', 'production')
),
has AS (SELECT model_run, bool_or(split_tagging = 'train') AS h FROM unified GROUP BY 1),
fit AS (SELECT u.model_run, u.scores FROM unified u JOIN has USING (model_run)
        WHERE (NOT has.h OR u.split_tagging = 'train') AND u.scores IS NOT NULL),
ranked AS (SELECT model_run, scores, count(*) OVER (PARTITION BY model_run ORDER BY scores
                                                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
                  count(*) OVER (PARTITION BY model_run) AS n FROM fit),
edges AS (SELECT model_run, k, min(scores) AS e FROM ranked, range(1, 10) t(k)
          WHERE cum * 10 >= k * n GROUP BY ALL)
SELECT u.model_run, u.customer_id, u.application_id, u.period, u.scores,
       CAST((SELECT count(*) FROM edges x WHERE x.model_run = u.model_run AND x.e < u.scores) AS BIGINT) AS decile
FROM unified u
