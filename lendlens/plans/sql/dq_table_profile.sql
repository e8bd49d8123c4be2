-- Per lending table: rows, distinct rows, distinct first-column values, date range and freshness.
SELECT 'loan_offers' AS table_name, CAST(count(*) AS BIGINT) AS rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM loan_offers)) AS distinct_rows, CAST(count(DISTINCT business_date) AS BIGINT) AS distinct_first, min(business_date) AS min_date, max(business_date) AS max_date, CAST(DATE '2026-01-05' - max(business_date) AS BIGINT) AS freshness_days FROM loan_offers
UNION ALL
SELECT 'bank_customers' AS table_name, CAST(count(*) AS BIGINT) AS rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM bank_customers)) AS distinct_rows, CAST(count(DISTINCT business_date) AS BIGINT) AS distinct_first, min(business_date) AS min_date, max(business_date) AS max_date, CAST(DATE '2026-01-05' - max(business_date) AS BIGINT) AS freshness_days FROM bank_customers
UNION ALL
SELECT 'eligibility_lists' AS table_name, CAST(count(*) AS BIGINT) AS rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM eligibility_lists)) AS distinct_rows, CAST(count(DISTINCT business_date) AS BIGINT) AS distinct_first, min(business_date) AS min_date, max(business_date) AS max_date, CAST(DATE '2026-01-05' - max(business_date) AS BIGINT) AS freshness_days FROM eligibility_lists
UNION ALL
SELECT 'loan_facilities' AS table_name, CAST(count(*) AS BIGINT) AS rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM loan_facilities)) AS distinct_rows, CAST(count(DISTINCT business_date) AS BIGINT) AS distinct_first, min(business_date) AS min_date, max(business_date) AS max_date, CAST(DATE '2026-01-05' - max(business_date) AS BIGINT) AS freshness_days FROM loan_facilities
UNION ALL
SELECT 'loan_vintage' AS table_name, CAST(count(*) AS BIGINT) AS rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM loan_vintage)) AS distinct_rows, CAST(count(DISTINCT business_date) AS BIGINT) AS distinct_first, min(business_date) AS min_date, max(business_date) AS max_date, CAST(DATE '2026-01-05' - max(business_date) AS BIGINT) AS freshness_days FROM loan_vintage
UNION ALL
SELECT 'collection_calls' AS table_name, CAST(count(*) AS BIGINT) AS rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM collection_calls)) AS distinct_rows, CAST(count(DISTINCT business_date) AS BIGINT) AS distinct_first, min(business_date) AS min_date, max(business_date) AS max_date, CAST(DATE '2026-01-05' - max(business_date) AS BIGINT) AS freshness_days FROM collection_calls
UNION ALL
SELECT 'notifications' AS table_name, CAST(count(*) AS BIGINT) AS rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM notifications)) AS distinct_rows, CAST(count(DISTINCT notification_id) AS BIGINT) AS distinct_first, min(CAST(timezone('UTC', notification_created_at) AS DATE)) AS min_date, max(CAST(timezone('UTC', notification_created_at) AS DATE)) AS max_date, CAST(DATE '2026-01-05' - max(CAST(timezone('UTC', notification_created_at) AS DATE)) AS BIGINT) AS freshness_days FROM notifications
UNION ALL
SELECT 'app_events' AS table_name, CAST(count(*) AS BIGINT) AS rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM app_events)) AS distinct_rows, CAST(count(DISTINCT event_time) AS BIGINT) AS distinct_first, min(CAST(timezone('UTC', event_time) AS DATE)) AS min_date, max(CAST(timezone('UTC', event_time) AS DATE)) AS max_date, CAST(DATE '2026-01-05' - max(CAST(timezone('UTC', event_time) AS DATE)) AS BIGINT) AS freshness_days FROM app_events
UNION ALL
SELECT 'campaign_messages' AS table_name, CAST(count(*) AS BIGINT) AS rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM campaign_messages)) AS distinct_rows, CAST(count(DISTINCT event_ts) AS BIGINT) AS distinct_first, min(CAST(timezone('UTC', event_ts) AS DATE)) AS min_date, max(CAST(timezone('UTC', event_ts) AS DATE)) AS max_date, CAST(DATE '2026-01-05' - max(CAST(timezone('UTC', event_ts) AS DATE)) AS BIGINT) AS freshness_days FROM campaign_messages
UNION ALL
SELECT 'model_scores' AS table_name, CAST(count(*) AS BIGINT) AS rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM model_scores)) AS distinct_rows, CAST(count(DISTINCT primary_key) AS BIGINT) AS distinct_first, min(CAST(NULL AS DATE)) AS min_date, max(CAST(NULL AS DATE)) AS max_date, CAST(DATE '2026-01-05' - max(CAST(NULL AS DATE)) AS BIGINT) AS freshness_days FROM model_scores
UNION ALL
SELECT 'account_balances' AS table_name, CAST(count(*) AS BIGINT) AS rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM account_balances)) AS distinct_rows, CAST(count(DISTINCT full_date) AS BIGINT) AS distinct_first, min(full_date) AS min_date, max(full_date) AS max_date, CAST(DATE '2026-01-05' - max(full_date) AS BIGINT) AS freshness_days FROM account_balances
UNION ALL
SELECT 'bank_transactions' AS table_name, CAST(count(*) AS BIGINT) AS rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM bank_transactions)) AS distinct_rows, CAST(count(DISTINCT transaction_id) AS BIGINT) AS distinct_first, min(transaction_date) AS min_date, max(transaction_date) AS max_date, CAST(DATE '2026-01-05' - max(transaction_date) AS BIGINT) AS freshness_days FROM bank_transactions
