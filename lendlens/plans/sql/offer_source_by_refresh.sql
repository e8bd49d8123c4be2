-- October 2025: enabled offers created that month are new, refreshed only that month carry over; newest kept with ties.
WITH r AS (SELECT DISTINCT * FROM loan_offers
           WHERE business_date = DATE '2025-10-31' AND offer_status = 'ENABLED' AND customer_id IS NOT NULL),
l AS (SELECT *, CASE WHEN CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-10-31' THEN 'new'
                     WHEN CAST(timezone('UTC', updated_at) AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-10-31'
                          THEN 'carry over' END AS source FROM r)
SELECT loan_offer_id, customer_id, source, product_code, created_at, updated_at FROM (
    SELECT *, dense_rank() OVER (PARTITION BY customer_id, source ORDER BY created_at DESC, updated_at DESC) AS k
    FROM l WHERE source IS NOT NULL) WHERE k = 1
