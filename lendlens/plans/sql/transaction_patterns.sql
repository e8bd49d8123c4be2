-- Volume, users, amount, weekday business-hour and weekend counts per category.
SELECT COALESCE(transaction_category, 'UNKNOWN') AS category,
       CAST(count(*) AS BIGINT) AS txns, CAST(count(DISTINCT customer_id) AS BIGINT) AS users,
       sum(transaction_amount) AS amount,
       CAST(count(*) FILTER (WHERE hour(transaction_datetime) BETWEEN 8 AND 16
                             AND dayofweek(transaction_datetime) NOT IN (0, 6)) AS BIGINT) AS business_hour_txns,
       CAST(count(*) FILTER (WHERE dayofweek(transaction_date) IN (0, 6)) AS BIGINT) AS weekend_txns
FROM bank_transactions GROUP BY ALL
