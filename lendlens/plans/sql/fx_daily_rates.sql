-- Daily plausible exchange rates per currency over the 30 days ending 2025-12-31.
SELECT non_idr_transaction_amount_currency AS currency, transaction_date,
       avg(CAST(exchange_rate AS DOUBLE)) AS mean_rate, min(exchange_rate) AS min_rate, max(exchange_rate) AS max_rate,
       CAST(count(*) AS BIGINT) AS txns
FROM bank_transactions
WHERE non_idr_transaction_amount_currency IS NOT NULL AND non_idr_transaction_amount_currency <> 'IDR'
  AND transaction_date BETWEEN DATE '2025-12-02' AND DATE '2025-12-31'
  AND exchange_rate > 1 AND exchange_rate < 100000
GROUP BY ALL
