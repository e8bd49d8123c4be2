-- Rows and customers passing each snapshot filter alone and together with all earlier ones.
WITH o AS (SELECT DISTINCT * FROM loan_offers),
f AS (
    SELECT customer_id,
           COALESCE(business_date BETWEEN DATE '2025-01-01' AND DATE '2026-01-05'
                    AND (business_date = last_day(business_date) OR business_date = DATE '2026-01-05'), false) AS f1,
           COALESCE(offer_status = 'ENABLED', false) AS f2, customer_id IS NOT NULL AS f3,
           COALESCE(last_day(CAST(timezone('UTC', expires_at) AS DATE)) >= last_day(business_date), false) AS f4,
           COALESCE(agreement_agreed_at IS NULL OR last_day(CAST(timezone('UTC', agreement_agreed_at) AS DATE)) >= business_date,
                    false) AS f5
    FROM o
),
g AS (SELECT customer_id, f1 AS a1, f2 AS a2, f3 AS a3, f4 AS a4, f5 AS a5,
             f1 AS c1, f1 AND f2 AS c2, f1 AND f2 AND f3 AS c3, f1 AND f2 AND f3 AND f4 AS c4,
             f1 AND f2 AND f3 AND f4 AND f5 AS c5 FROM f),
l AS (
    SELECT 1 AS i, 'date' AS n, a1 AS a, c1 AS c, customer_id FROM g UNION ALL
    SELECT 2, 'enabled', a2, c2, customer_id FROM g UNION ALL SELECT 3, 'customer', a3, c3, customer_id FROM g UNION ALL
    SELECT 4, 'expiry', a4, c4, customer_id FROM g UNION ALL SELECT 5, 'agreement', a5, c5, customer_id FROM g
)
SELECT CAST(i AS BIGINT) AS filter_order, n AS filter_name, CAST(count(*) FILTER (WHERE a) AS BIGINT) AS alone_rows,
       CAST(count(DISTINCT customer_id) FILTER (WHERE a) AS BIGINT) AS alone_customers,
       CAST(count(*) FILTER (WHERE c) AS BIGINT) AS cumulative_rows,
       CAST(count(DISTINCT customer_id) FILTER (WHERE c) AS BIGINT) AS cumulative_customers
FROM l GROUP BY i, n
