-- Distinct customers per run, period, propensity bin, risk band and take-up.
WITH u AS (SELECT DISTINCT * FROM model_scores),
parts AS (SELECT *, string_split(primary_key, '|') AS p, COALESCE(split_tagging, 'production') AS split FROM u),
unified AS (
    SELECT p[1] AS customer_id, p[2] AS application_id, CAST(strptime(p[3] || '-01', '%Y-%m-%d') AS DATE) AS period,
           model_run, split AS split_tagging, flag_takeup, scores, scores_bin
    FROM parts
    WHERE primary_key IS NOT NULL AND len(p) >= 3 AND NOT list_contains(p, '')
      AND regexp_full_match(p[3], '[0-9]{4}-(0[1-9]|1[0-2])') AND split IN ('train', 'test', 'oot', 'production')
),
risk AS (
    SELECT customer_id, period, ews_calibrated_score,
           CAST(CASE WHEN ews_calibrated_score <= 496 THEN 1 WHEN ews_calibrated_score <= 671 THEN 2
                     WHEN ews_calibrated_score <= 734 THEN 3 WHEN ews_calibrated_score <= 765 THEN 4
                     WHEN ews_calibrated_score <= 786 THEN 5 WHEN ews_calibrated_score <= 801 THEN 6
                     WHEN ews_calibrated_score <= 812 THEN 7 WHEN ews_calibrated_score <= 821 THEN 8
                     WHEN ews_calibrated_score <= 827 THEN 9 ELSE 10 END AS BIGINT) AS risk_band
    FROM (SELECT customer_id, CAST(date_trunc('month', business_date) AS DATE) AS period, ews_calibrated_score,
                 row_number() OVER (PARTITION BY customer_id, date_trunc('month', business_date)
                                    ORDER BY business_date DESC, ews_calibrated_score) AS r
          FROM eligibility_lists WHERE ews_calibrated_score IS NOT NULL) WHERE r = 1
)
SELECT model_run, period, scores_bin, risk_band, flag_takeup, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM unified LEFT JOIN risk USING (customer_id, period)
GROUP BY ALL
