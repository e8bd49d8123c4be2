-- Take-up per run and bin, monotonicity and top-to-bottom ratio.
WITH u AS (SELECT DISTINCT * FROM model_scores),
parts AS (SELECT *, string_split(primary_key, '|') AS p, COALESCE(split_tagging, 'production') AS split FROM u),
unified AS (
    SELECT p[1] AS customer_id, p[2] AS application_id, CAST(strptime(p[3] || '-01', '%Y-%m-%d') AS DATE) AS period,
           model_run, split AS split_tagging, flag_takeup, scores, scores_bin
    FROM parts
    WHERE primary_key IS NOT NULL AND len(p) >= 3 AND NOT list_contains(p, '')
      AND regexp_full_match(p[3], '[0-9]{4}-(0[1-9]|1[0-2])') AND split IN ('train', 'test', 'oot', 'production')
),
b AS (SELECT model_run, scores_bin, CAST(count(*) AS BIGINT) AS rows_scored,
             CAST(count(*) FILTER (WHERE flag_takeup = 1) AS BIGINT) AS takeups FROM unified GROUP BY ALL),
r AS (SELECT *, round(100.0 * takeups / rows_scored, 2) AS takeup_rate FROM b),
w AS (SELECT *, lag(takeup_rate) OVER (PARTITION BY model_run ORDER BY scores_bin) AS prev FROM r),
run AS (SELECT model_run, bool_and(prev IS NULL OR takeup_rate >= prev) AS monotonic,
               arg_max(takeup_rate, scores_bin) AS hi, arg_min(takeup_rate, scores_bin) AS lo FROM w GROUP BY 1)
SELECT r.model_run, r.scores_bin, r.rows_scored, r.takeups, r.takeup_rate, run.monotonic,
       CASE WHEN run.lo <> 0 THEN run.hi / run.lo END AS top_bottom_ratio
FROM r JOIN run USING (model_run)
