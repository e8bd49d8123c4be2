-- Bin-to-bin migration between the two model runs for the same customer and period.
WITH u AS (SELECT DISTINCT * FROM model_scores),
parts AS (SELECT *, string_split(primary_key, '|') AS p, COALESCE(split_tagging, 'production') AS split FROM u),
kept AS (
    SELECT p[1] AS customer_id, p[2] AS application_id, p[3] AS period, model_run, scores, split AS split_tagging,
           flag_takeup, scores_bin FROM parts
    WHERE primary_key IS NOT NULL AND len(p) >= 3 AND NOT list_contains(p, '')
      AND regexp_full_match(p[3], '[0-9]{4}-(0[1-9]|1[0-2])') AND split IN ('train', 'test', 'oot', 'production')
),
one AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_run, customer_id, period
                                                ORDER BY application_id, scores NULLS LAST, split_tagging NULLS FIRST,
                                                         flag_takeup NULLS FIRST, scores_bin NULLS FIRST) AS r
                   FROM kept) WHERE r = 1
),
pairs AS (
    SELECT a.scores_bin AS bin_a, b.scores_bin AS bin_b FROM one a JOIN one b USING (customer_id, period)
    WHERE a.model_run = 'propensity_iter4' AND b.model_run = 'propensity_iter5'
),
c AS (SELECT bin_a, bin_b, CAST(count(*) AS BIGINT) AS customers FROM pairs GROUP BY ALL)
SELECT *, 100.0 * customers / sum(customers) OVER (PARTITION BY bin_a) AS share_of_a_pct, bin_a = bin_b AS same_bin
FROM c
