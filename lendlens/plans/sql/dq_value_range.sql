-- Per run: score extremes, nearest-rank quartiles, nulls and out-of-bound counts.
WITH r AS (SELECT model_run, scores, count(*) OVER (PARTITION BY model_run ORDER BY scores
                                                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
                  count(scores) OVER (PARTITION BY model_run) AS n
           FROM model_scores WHERE scores IS NOT NULL),
q AS (SELECT model_run, min(scores) FILTER (WHERE cum * 4 >= n) AS q1, min(scores) FILTER (WHERE cum * 2 >= n) AS median,
             min(scores) FILTER (WHERE cum * 4 >= 3 * n) AS q3 FROM r GROUP BY 1),
a AS (SELECT model_run, min(scores) AS min_score, max(scores) AS max_score,
             CAST(count(*) FILTER (WHERE scores IS NULL) AS BIGINT) AS null_scores,
             CAST(count(*) FILTER (WHERE scores < 0 OR scores > 1) AS BIGINT) AS scores_out,
             CAST(count(*) FILTER (WHERE scores_bin < 0 OR scores_bin > 9) AS BIGINT) AS bins_out
      FROM model_scores GROUP BY 1)
SELECT a.model_run, min_score, q1, median, q3, max_score, null_scores, scores_out, bins_out,
       scores_out = 0 AND bins_out = 0 AS ok
FROM a LEFT JOIN q USING (model_run)
