-- KS per run and split: largest gap between the class score distributions, and the smallest score reaching it.
WITH u AS (SELECT DISTINCT * FROM model_scores),
parts AS (SELECT *, string_split(primary_key, '|') AS p, COALESCE(split_tagging, 'production') AS split FROM u),
unified AS (
    SELECT p[1] AS customer_id, p[2] AS application_id, CAST(strptime(p[3] || '-01', '%Y-%m-%d') AS DATE) AS period,
           model_run, split AS split_tagging, flag_takeup, scores, scores_bin
    FROM parts
    WHERE primary_key IS NOT NULL AND len(p) >= 3 AND NOT list_contains(p, '')
      AND regexp_full_match(p[3], '[0-9]{4}-(0[1-9]|1[0-2])') AND split IN ('train', 'test', 'oot', 'production')
),
lab AS (SELECT * FROM unified WHERE flag_takeup IN (0, 1) AND scores IS NOT NULL),
tot AS (SELECT model_run, split_tagging, count(*) FILTER (WHERE flag_takeup = 1) AS P,
               count(*) FILTER (WHERE flag_takeup = 0) AS N FROM lab GROUP BY ALL),
per AS (SELECT model_run, split_tagging, scores, count(*) FILTER (WHERE flag_takeup = 1) AS pos,
               count(*) FILTER (WHERE flag_takeup = 0) AS neg FROM lab GROUP BY ALL),
cum AS (SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn FROM per
        WINDOW w AS (PARTITION BY model_run, split_tagging ORDER BY scores ROWS UNBOUNDED PRECEDING)),
gap AS (SELECT c.model_run, c.split_tagging, c.scores, round(abs(c.cp / t.P - c.cn / t.N), 12) AS g, t.P, t.N
        FROM cum c JOIN tot t USING (model_run, split_tagging))
SELECT model_run, split_tagging,
       CASE WHEN min(P) > 0 AND min(N) > 0 THEN max(g) END AS ks,
       CASE WHEN min(P) > 0 AND min(N) > 0 THEN arg_min(scores, (-g, scores)) END AS ks_score
FROM gap GROUP BY ALL
