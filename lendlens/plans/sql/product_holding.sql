-- Products per person on 2025-12-31, holding tier and a global rank.
WITH links AS (SELECT customer_id, max(id_number) AS id_number FROM bank_customers
               WHERE id_number IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1),
r AS (SELECT DISTINCT b.*, COALESCE(l.id_number, b.customer_id) AS person
      FROM account_balances b LEFT JOIN links l USING (customer_id) WHERE b.full_date = DATE '2025-12-31'),
p AS (SELECT person, CAST(count(DISTINCT CASE WHEN total_balance <> 0 THEN account_category END) AS BIGINT) AS products,
             sum(total_balance) FILTER (WHERE currency_code = 'IDR') AS idr_balance FROM r GROUP BY 1)
SELECT person, products, CASE WHEN products <= 2 THEN '1-2' WHEN products <= 4 THEN '3-4' ELSE '5+' END AS tier,
       idr_balance,
       CAST(row_number() OVER (ORDER BY products DESC, idr_balance DESC NULLS LAST, person) AS BIGINT) AS rank
FROM p
