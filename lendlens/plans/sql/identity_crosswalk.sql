-- One row per person with the id of each core system.
WITH x AS (
    SELECT id_number,
           max(CASE WHEN customer_source = 'RETAIL_APP' THEN customer_id END) AS retail_id,
           max(CASE WHEN customer_source = 'LENDING_CORE' THEN customer_id END) AS lending_id,
           max(CASE WHEN customer_source = 'PARTNER_WALLET' THEN customer_id END) AS partner_id
    FROM bank_customers WHERE id_number IS NOT NULL GROUP BY id_number
)
SELECT *, CAST((retail_id IS NOT NULL)::INT + (lending_id IS NOT NULL)::INT + (partner_id IS NOT NULL)::INT AS BIGINT)
          AS systems
FROM x
