-- Drawn plus undrawn provision per date and deal type, nulls as zero.
WITH vint AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_reference, business_date ORDER BY loaded_at DESC) AS rn
        FROM loan_vintage) WHERE rn = 1
)
SELECT business_date, deal_type, CAST(count(DISTINCT deal_reference) AS BIGINT) AS loans,
       sum(COALESCE(ckpn_drawn, 0)) AS drawn, sum(COALESCE(ckpn_undrawn, 0)) AS undrawn,
       sum(COALESCE(ckpn_drawn, 0)) + sum(COALESCE(ckpn_undrawn, 0)) AS provision
FROM vint GROUP BY ALL
