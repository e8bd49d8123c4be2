-- Time deposits on 2025-12-31 per product.
WITH r AS (
    SELECT DISTINCT * FROM account_balances WHERE full_date = DATE '2025-12-31' AND account_type = 'TIME_DEPOSIT'
)
SELECT product_subtype, CAST(count(DISTINCT account_number) AS BIGINT) AS accounts, sum(total_balance) AS balance,
       sum(CAST(interest_rate AS DOUBLE) * CAST(total_balance AS DOUBLE)) FILTER (WHERE interest_rate IS NOT NULL)
         / NULLIF(sum(CAST(total_balance AS DOUBLE)) FILTER (WHERE interest_rate IS NOT NULL), 0) AS weighted_rate,
       avg(CAST(tenor AS DOUBLE)) AS mean_tenor,
       100.0 * count(*) FILTER (WHERE automatic_rollover IN ('ARO', 'ARO+')) / count(*) AS rollover_pct,
       100.0 * count(*) FILTER (WHERE is_early_redemption) / NULLIF(count(is_early_redemption), 0) AS early_redemption_pct
FROM r GROUP BY product_subtype
