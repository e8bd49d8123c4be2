-- Vintage keys (loan, date) on more than one row, with distinct rows and surplus.
WITH r AS (SELECT *, count(*) AS n FROM loan_vintage GROUP BY ALL)
SELECT deal_reference, business_date, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - 1 AS BIGINT) AS surplus, count(*) = 1 AS exact_only
FROM r GROUP BY deal_reference, business_date HAVING sum(n) > 1
