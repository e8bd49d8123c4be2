-- Monthly risk pack per deal type from the vintage panel as last loaded.
WITH vint AS (
    SELECT *, loan_status = 'ACTIVE' AS active, date_trunc('month', writeoff_date) = date_trunc('month', business_date) AS wo_now
    FROM loan_vintage
    QUALIFY row_number() OVER (PARTITION BY deal_reference, business_date ORDER BY loaded_at DESC) = 1
),
a AS (
    SELECT business_date, deal_type, count(*) FILTER (active) AS active_loans,
           COALESCE(-sum(outstanding_balance) FILTER (active), 0) AS balance,
           COALESCE(-sum(outstanding_balance) FILTER (active AND dpd > 90), 0) AS npl_balance,
           COALESCE(sum(ckpn_drawn), 0) + COALESCE(sum(ckpn_undrawn), 0) AS provision,
           -COALESCE(sum(principal_wo) FILTER (wo_now), 0) - COALESCE(sum(interest_wo) FILTER (wo_now), 0) AS wo_amount,
           COALESCE(sum(ytd_recovery) FILTER (wo_now), 0) AS recovery
    FROM vint GROUP BY 1, 2
)
SELECT business_date, deal_type, active_loans, balance, npl_balance, 100 * CAST(npl_balance AS DOUBLE) / nullif(CAST(balance AS DOUBLE), 0) AS npl_ratio_pct,
       provision, 100 * CAST(provision AS DOUBLE) / nullif(CAST(npl_balance AS DOUBLE), 0) AS coverage_pct, wo_amount, recovery
FROM a
