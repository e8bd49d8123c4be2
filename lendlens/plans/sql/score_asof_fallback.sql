-- Score per offered customer-month: newest earlier-month score, else the same month's, else none.
WITH kept AS (
    SELECT DISTINCT * FROM loan_offers
    WHERE business_date BETWEEN DATE '2025-01-01' AND DATE '2026-01-05'
      AND (business_date = last_day(business_date) OR business_date = DATE '2026-01-05')
      AND offer_status = 'ENABLED' AND customer_id IS NOT NULL
      AND last_day(CAST(timezone('UTC', expires_at) AS DATE)) >= last_day(business_date)
      AND (agreement_agreed_at IS NULL
           OR last_day(CAST(timezone('UTC', agreement_agreed_at) AS DATE)) >= business_date)
),
ranked AS (
    SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS cd, CAST(timezone('UTC', expires_at) AS DATE) AS ed,
           dense_rank() OVER (PARTITION BY customer_id, business_date ORDER BY created_at DESC, updated_at DESC) AS rk
    FROM kept
),
snapc AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', business_date) AS DATE) AS month FROM ranked WHERE rk = 1),
u AS (SELECT DISTINCT * FROM model_scores),
parts AS (SELECT *, string_split(primary_key, '|') AS p, COALESCE(split_tagging, 'production') AS split FROM u),
unified AS (
    SELECT p[1] AS customer_id, p[2] AS application_id, CAST(strptime(p[3] || '-01', '%Y-%m-%d') AS DATE) AS period,
           model_run, split AS split_tagging, flag_takeup, scores, scores_bin
    FROM parts
    WHERE primary_key IS NOT NULL AND len(p) >= 3 AND NOT list_contains(p, '')
      AND regexp_full_match(p[3], '[0-9]{4}-(0[1-9]|1[0-2])') AND split IN ('train', 'test', 'oot', 'production')
),
cand AS (SELECT t.customer_id, t.month, u.period, u.model_run, u.scores, u.scores_bin, u.application_id,
                CASE WHEN u.period < t.month THEN 0 ELSE 1 END AS tier
         FROM snapc t JOIN unified u ON u.customer_id = t.customer_id AND u.period <= t.month),
pick AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, month
                                                     ORDER BY tier, period DESC, scores, application_id, model_run) AS r
                        FROM cand) WHERE r = 1)
SELECT t.customer_id, t.month, p.period AS score_period, p.model_run, p.scores, p.scores_bin,
       CASE WHEN p.tier = 0 THEN 'earlier' WHEN p.tier = 1 THEN 'same' ELSE 'none' END AS score_source
FROM snapc t LEFT JOIN pick p USING (customer_id, month)
