-- Share of unified score rows per bin within each run and period.
WITH u AS (
    SELECT DISTINCT * FROM model_scores
),
parts AS (
    SELECT *, string_split(primary_key, '|') AS p, COALESCE(split_tagging, 'production') AS split FROM u
),
kept AS (
    SELECT model_run, CAST(strptime(p[3] || '-01', '%Y-%m-%d') AS DATE) AS period, scores_bin
    FROM parts
    WHERE primary_key IS NOT NULL AND len(p) >= 3 AND NOT list_contains(p, '')
      AND regexp_full_match(p[3], '[0-9]{4}-(0[1-9]|1[0-2])')
      AND split IN ('train', 'test', 'oot', 'production')
),
c AS (SELECT model_run, period, scores_bin, CAST(count(*) AS BIGINT) AS rows_in_bin FROM kept GROUP BY ALL)
SELECT *, 100.0 * rows_in_bin / sum(rows_in_bin) OVER (PARTITION BY model_run, period) AS share_pct,
       (100.0 * rows_in_bin / sum(rows_in_bin) OVER (PARTITION BY model_run, period) < 5
        OR 100.0 * rows_in_bin / sum(rows_in_bin) OVER (PARTITION BY model_run, period) > 20) AS out_of_range
FROM c
