-- First-payment label per loan from its newest month-on-book-one row (bad above 3 days past due).
WITH loans AS (SELECT DISTINCT deal_reference FROM loan_vintage WHERE deal_reference IS NOT NULL),
m1 AS (SELECT deal_reference, dpd FROM (
          SELECT *, row_number() OVER (PARTITION BY deal_reference ORDER BY loaded_at DESC, business_date DESC) AS r
          FROM loan_vintage WHERE mob = 1) WHERE r = 1)
SELECT l.deal_reference, m1.dpd AS dpd_mob1,
       CAST(CASE WHEN m1.dpd > 3 THEN 1 WHEN m1.dpd IS NOT NULL THEN 0 END AS BIGINT) AS flag_bad,
       CAST(1 - CASE WHEN m1.dpd > 3 THEN 1 WHEN m1.dpd IS NOT NULL THEN 0 END AS BIGINT) AS flag_good
FROM loans l LEFT JOIN m1 USING (deal_reference)
