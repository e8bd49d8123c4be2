-- Foreign balances on 2025-12-31 converted at each currency's newest plausible rate.
WITH r AS (
    SELECT non_idr_transaction_amount_currency AS currency_code,
           arg_min(exchange_rate, (-epoch_us(transaction_datetime), transaction_id)) AS rate
    FROM bank_transactions
    WHERE non_idr_transaction_amount_currency IS NOT NULL AND non_idr_transaction_amount_currency <> 'IDR'
      AND exchange_rate > 1 AND exchange_rate < 100000 AND transaction_datetime < TIMESTAMP '2026-01-01 00:00:00'
    GROUP BY 1
),
b AS (SELECT DISTINCT * FROM account_balances WHERE full_date = DATE '2025-12-31' AND currency_code <> 'IDR'),
a AS (SELECT currency_code, customer_source, CAST(count(DISTINCT account_number) AS BIGINT) AS accounts,
             sum(total_balance) AS foreign_balance FROM b GROUP BY ALL)
SELECT a.currency_code, a.customer_source, a.accounts, a.foreign_balance, r.rate,
       CAST(a.foreign_balance * r.rate AS DECIMAL(38, 9)) AS idr_equivalent
FROM a LEFT JOIN r USING (currency_code)
