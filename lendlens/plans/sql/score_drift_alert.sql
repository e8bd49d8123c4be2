-- High-tier share per run and period; alert when under 25% this and the previous month.
WITH u AS (SELECT DISTINCT * FROM model_scores),
parts AS (SELECT *, string_split(primary_key, '|') AS p, COALESCE(split_tagging, 'production') AS split FROM u),
unified AS (
    SELECT p[1] AS customer_id, p[2] AS application_id, CAST(strptime(p[3] || '-01', '%Y-%m-%d') AS DATE) AS period,
           model_run, split AS split_tagging, flag_takeup, scores, scores_bin
    FROM parts
    WHERE primary_key IS NOT NULL AND len(p) >= 3 AND NOT list_contains(p, '')
      AND regexp_full_match(p[3], '[0-9]{4}-(0[1-9]|1[0-2])') AND split IN ('train', 'test', 'oot', 'production')
),
s AS (SELECT model_run, period, 100.0 * count(*) FILTER (WHERE scores_bin BETWEEN 7 AND 9) / count(*) AS high_share_pct
      FROM unified GROUP BY ALL)
SELECT a.model_run, a.period, a.high_share_pct, COALESCE(a.high_share_pct < 25 AND b.high_share_pct < 25, false) AS alert
FROM s a LEFT JOIN s b ON b.model_run = a.model_run AND b.period = CAST(a.period - INTERVAL 1 MONTH AS DATE)
