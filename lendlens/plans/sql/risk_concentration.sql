-- High- and low-risk shares per propensity bin of the current run against concentration limits.
WITH u AS (SELECT DISTINCT * FROM model_scores),
parts AS (SELECT *, string_split(primary_key, '|') AS p, COALESCE(split_tagging, 'production') AS split FROM u),
unified AS (
    SELECT p[1] AS customer_id, p[2] AS application_id, CAST(strptime(p[3] || '-01', '%Y-%m-%d') AS DATE) AS period,
           model_run, split AS split_tagging, flag_takeup, scores, scores_bin
    FROM parts
    WHERE primary_key IS NOT NULL AND len(p) >= 3 AND NOT list_contains(p, '')
      AND regexp_full_match(p[3], '[0-9]{4}-(0[1-9]|1[0-2])') AND split IN ('train', 'test', 'oot', 'production')
),
rg AS (SELECT customer_id, period, risk_group FROM (
         SELECT customer_id, CAST(date_trunc('month', business_date) AS DATE) AS period, risk_group,
                row_number() OVER (PARTITION BY customer_id, date_trunc('month', business_date)
                                   ORDER BY business_date DESC, risk_group) AS r
         FROM eligibility_lists WHERE risk_group IS NOT NULL) WHERE r = 1),
x AS (SELECT u.scores_bin, u.customer_id, COALESCE(rg.risk_group, 'UNKNOWN') AS g
      FROM unified u LEFT JOIN rg USING (customer_id, period) WHERE u.model_run = 'propensity_iter5'),
a AS (SELECT scores_bin, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
             100.0 * count(DISTINCT customer_id) FILTER (WHERE g = 'HIGH') / count(DISTINCT customer_id) AS high_pct,
             100.0 * count(DISTINCT customer_id) FILTER (WHERE g = 'LOW') / count(DISTINCT customer_id) AS low_pct FROM x GROUP BY 1)
SELECT scores_bin, customers, high_pct, low_pct,
       COALESCE(high_pct > 30 OR (scores_bin = (SELECT max(scores_bin) FROM a) AND (high_pct >= 20 OR low_pct <= 50))
                OR (scores_bin = (SELECT max(scores_bin) FROM a WHERE scores_bin < (SELECT max(scores_bin) FROM a)) AND high_pct >= 15), false)
         AS breach
FROM a
