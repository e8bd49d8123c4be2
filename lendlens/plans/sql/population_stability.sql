-- PSI of each period's bin mix against the run's earliest period (shares floored at 0.0001).
WITH u AS (SELECT DISTINCT * FROM model_scores),
parts AS (SELECT *, string_split(primary_key, '|') AS p, COALESCE(split_tagging, 'production') AS split FROM u),
unified AS (
    SELECT p[1] AS customer_id, p[2] AS application_id, CAST(strptime(p[3] || '-01', '%Y-%m-%d') AS DATE) AS period,
           model_run, split AS split_tagging, flag_takeup, scores, scores_bin
    FROM parts
    WHERE primary_key IS NOT NULL AND len(p) >= 3 AND NOT list_contains(p, '')
      AND regexp_full_match(p[3], '[0-9]{4}-(0[1-9]|1[0-2])') AND split IN ('train', 'test', 'oot', 'production')
),
c AS (SELECT model_run, period, scores_bin, count(*) AS n FROM unified GROUP BY ALL),
t AS (SELECT model_run, period, sum(n) AS tot FROM c GROUP BY ALL),
b AS (SELECT model_run, min(period) AS baseline_period FROM t GROUP BY 1),
grid AS (SELECT t.model_run, t.period, b.baseline_period, k AS scores_bin FROM t JOIN b USING (model_run), range(0, 10) r(k)),
s AS (SELECT c.model_run, c.period, c.scores_bin, c.n / t.tot AS sh FROM c JOIN t USING (model_run, period))
SELECT g.model_run, g.baseline_period, g.period,
       sum((greatest(COALESCE(a.sh, 0), 0.0001) - greatest(COALESCE(e.sh, 0), 0.0001))
           * ln(greatest(COALESCE(a.sh, 0), 0.0001) / greatest(COALESCE(e.sh, 0), 0.0001))) AS psi,
       sum((greatest(COALESCE(a.sh, 0), 0.0001) - greatest(COALESCE(e.sh, 0), 0.0001))
           * ln(greatest(COALESCE(a.sh, 0), 0.0001) / greatest(COALESCE(e.sh, 0), 0.0001))) > 0.25 AS unstable
FROM grid g
LEFT JOIN s a ON a.model_run = g.model_run AND a.period = g.period AND a.scores_bin = g.scores_bin
LEFT JOIN s e ON e.model_run = g.model_run AND e.period = g.baseline_period AND e.scores_bin = g.scores_bin
WHERE g.period <> g.baseline_period
GROUP BY ALL
