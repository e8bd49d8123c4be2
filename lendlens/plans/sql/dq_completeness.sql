-- Null count and filled percentage of every column of every lending table.
WITH x AS (
SELECT 'loan_offers' AS table_name, 'business_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(business_date) AS BIGINT) AS nulls FROM loan_offers
UNION ALL
SELECT 'loan_offers' AS table_name, 'loan_offer_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(loan_offer_id) AS BIGINT) AS nulls FROM loan_offers
UNION ALL
SELECT 'loan_offers' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(customer_id) AS BIGINT) AS nulls FROM loan_offers
UNION ALL
SELECT 'loan_offers' AS table_name, 'offer_status' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(offer_status) AS BIGINT) AS nulls FROM loan_offers
UNION ALL
SELECT 'loan_offers' AS table_name, 'product_code' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(product_code) AS BIGINT) AS nulls FROM loan_offers
UNION ALL
SELECT 'loan_offers' AS table_name, 'risk_bracket' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(risk_bracket) AS BIGINT) AS nulls FROM loan_offers
UNION ALL
SELECT 'loan_offers' AS table_name, 'installment_initial_facility_limit' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(installment_initial_facility_limit) AS BIGINT) AS nulls FROM loan_offers
UNION ALL
SELECT 'loan_offers' AS table_name, 'overdraft_initial_facility_limit' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(overdraft_initial_facility_limit) AS BIGINT) AS nulls FROM loan_offers
UNION ALL
SELECT 'loan_offers' AS table_name, 'created_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(created_at) AS BIGINT) AS nulls FROM loan_offers
UNION ALL
SELECT 'loan_offers' AS table_name, 'updated_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(updated_at) AS BIGINT) AS nulls FROM loan_offers
UNION ALL
SELECT 'loan_offers' AS table_name, 'expires_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(expires_at) AS BIGINT) AS nulls FROM loan_offers
UNION ALL
SELECT 'loan_offers' AS table_name, 'agreement_agreed_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(agreement_agreed_at) AS BIGINT) AS nulls FROM loan_offers
UNION ALL
SELECT 'loan_offers' AS table_name, 'is_deleted' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(is_deleted) AS BIGINT) AS nulls FROM loan_offers
UNION ALL
SELECT 'loan_offers' AS table_name, 'event_time' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(event_time) AS BIGINT) AS nulls FROM loan_offers
UNION ALL
SELECT 'bank_customers' AS table_name, 'business_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(business_date) AS BIGINT) AS nulls FROM bank_customers
UNION ALL
SELECT 'bank_customers' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(customer_id) AS BIGINT) AS nulls FROM bank_customers
UNION ALL
SELECT 'bank_customers' AS table_name, 'id_number' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(id_number) AS BIGINT) AS nulls FROM bank_customers
UNION ALL
SELECT 'bank_customers' AS table_name, 'customer_source' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(customer_source) AS BIGINT) AS nulls FROM bank_customers
UNION ALL
SELECT 'bank_customers' AS table_name, 'customer_status' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(customer_status) AS BIGINT) AS nulls FROM bank_customers
UNION ALL
SELECT 'bank_customers' AS table_name, 'customer_start_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(customer_start_date) AS BIGINT) AS nulls FROM bank_customers
UNION ALL
SELECT 'bank_customers' AS table_name, 'date_of_birth' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(date_of_birth) AS BIGINT) AS nulls FROM bank_customers
UNION ALL
SELECT 'bank_customers' AS table_name, 'partner_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(partner_name) AS BIGINT) AS nulls FROM bank_customers
UNION ALL
SELECT 'bank_customers' AS table_name, 'province' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(province) AS BIGINT) AS nulls FROM bank_customers
UNION ALL
SELECT 'bank_customers' AS table_name, 'total_balance' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(total_balance) AS BIGINT) AS nulls FROM bank_customers
UNION ALL
SELECT 'eligibility_lists' AS table_name, 'business_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(business_date) AS BIGINT) AS nulls FROM eligibility_lists
UNION ALL
SELECT 'eligibility_lists' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(customer_id) AS BIGINT) AS nulls FROM eligibility_lists
UNION ALL
SELECT 'eligibility_lists' AS table_name, 'list_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(list_name) AS BIGINT) AS nulls FROM eligibility_lists
UNION ALL
SELECT 'eligibility_lists' AS table_name, 'category' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(category) AS BIGINT) AS nulls FROM eligibility_lists
UNION ALL
SELECT 'eligibility_lists' AS table_name, 'waterfall_failure_step' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(waterfall_failure_step) AS BIGINT) AS nulls FROM eligibility_lists
UNION ALL
SELECT 'eligibility_lists' AS table_name, 'flag_offer_upload' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(flag_offer_upload) AS BIGINT) AS nulls FROM eligibility_lists
UNION ALL
SELECT 'eligibility_lists' AS table_name, 'risk_group' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(risk_group) AS BIGINT) AS nulls FROM eligibility_lists
UNION ALL
SELECT 'eligibility_lists' AS table_name, 'ews_calibrated_score' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(ews_calibrated_score) AS BIGINT) AS nulls FROM eligibility_lists
UNION ALL
SELECT 'eligibility_lists' AS table_name, 'ews_calibrated_scores_bin' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(ews_calibrated_scores_bin) AS BIGINT) AS nulls FROM eligibility_lists
UNION ALL
SELECT 'eligibility_lists' AS table_name, 'product_code' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(product_code) AS BIGINT) AS nulls FROM eligibility_lists
UNION ALL
SELECT 'loan_facilities' AS table_name, 'business_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(business_date) AS BIGINT) AS nulls FROM loan_facilities
UNION ALL
SELECT 'loan_facilities' AS table_name, 'facility_reference' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(facility_reference) AS BIGINT) AS nulls FROM loan_facilities
UNION ALL
SELECT 'loan_facilities' AS table_name, 'cif' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(cif) AS BIGINT) AS nulls FROM loan_facilities
UNION ALL
SELECT 'loan_facilities' AS table_name, 'status' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(status) AS BIGINT) AS nulls FROM loan_facilities
UNION ALL
SELECT 'loan_facilities' AS table_name, 'facility_type' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(facility_type) AS BIGINT) AS nulls FROM loan_facilities
UNION ALL
SELECT 'loan_facilities' AS table_name, 'plafond' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(plafond) AS BIGINT) AS nulls FROM loan_facilities
UNION ALL
SELECT 'loan_facilities' AS table_name, 'plafond_awal' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(plafond_awal) AS BIGINT) AS nulls FROM loan_facilities
UNION ALL
SELECT 'loan_facilities' AS table_name, 'unused_amount' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(unused_amount) AS BIGINT) AS nulls FROM loan_facilities
UNION ALL
SELECT 'loan_facilities' AS table_name, 'start_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(start_date) AS BIGINT) AS nulls FROM loan_facilities
UNION ALL
SELECT 'loan_facilities' AS table_name, 'maturity_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(maturity_date) AS BIGINT) AS nulls FROM loan_facilities
UNION ALL
SELECT 'loan_vintage' AS table_name, 'business_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(business_date) AS BIGINT) AS nulls FROM loan_vintage
UNION ALL
SELECT 'loan_vintage' AS table_name, 'lfs_customer_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(lfs_customer_id) AS BIGINT) AS nulls FROM loan_vintage
UNION ALL
SELECT 'loan_vintage' AS table_name, 'facility_reference' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(facility_reference) AS BIGINT) AS nulls FROM loan_vintage
UNION ALL
SELECT 'loan_vintage' AS table_name, 'deal_reference' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(deal_reference) AS BIGINT) AS nulls FROM loan_vintage
UNION ALL
SELECT 'loan_vintage' AS table_name, 'deal_type' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(deal_type) AS BIGINT) AS nulls FROM loan_vintage
UNION ALL
SELECT 'loan_vintage' AS table_name, 'mob' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(mob) AS BIGINT) AS nulls FROM loan_vintage
UNION ALL
SELECT 'loan_vintage' AS table_name, 'start_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(start_date) AS BIGINT) AS nulls FROM loan_vintage
UNION ALL
SELECT 'loan_vintage' AS table_name, 'facility_start_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(facility_start_date) AS BIGINT) AS nulls FROM loan_vintage
UNION ALL
SELECT 'loan_vintage' AS table_name, 'first_due_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(first_due_date) AS BIGINT) AS nulls FROM loan_vintage
UNION ALL
SELECT 'loan_vintage' AS table_name, 'maturity_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(maturity_date) AS BIGINT) AS nulls FROM loan_vintage
UNION ALL
SELECT 'loan_vintage' AS table_name, 'plafond' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(plafond) AS BIGINT) AS nulls FROM loan_vintage
UNION ALL
SELECT 'loan_vintage' AS table_name, 'plafond_facility' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(plafond_facility) AS BIGINT) AS nulls FROM loan_vintage
UNION ALL
SELECT 'loan_vintage' AS table_name, 'outstanding_balance' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(outstanding_balance) AS BIGINT) AS nulls FROM loan_vintage
UNION ALL
SELECT 'loan_vintage' AS table_name, 'dpd' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(dpd) AS BIGINT) AS nulls FROM loan_vintage
UNION ALL
SELECT 'loan_vintage' AS table_name, 'loan_status' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(loan_status) AS BIGINT) AS nulls FROM loan_vintage
UNION ALL
SELECT 'loan_vintage' AS table_name, 'closed_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(closed_date) AS BIGINT) AS nulls FROM loan_vintage
UNION ALL
SELECT 'loan_vintage' AS table_name, 'close_reason' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(close_reason) AS BIGINT) AS nulls FROM loan_vintage
UNION ALL
SELECT 'loan_vintage' AS table_name, 'ckpn_drawn' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(ckpn_drawn) AS BIGINT) AS nulls FROM loan_vintage
UNION ALL
SELECT 'loan_vintage' AS table_name, 'ckpn_undrawn' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(ckpn_undrawn) AS BIGINT) AS nulls FROM loan_vintage
UNION ALL
SELECT 'loan_vintage' AS table_name, 'writeoff_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(writeoff_date) AS BIGINT) AS nulls FROM loan_vintage
UNION ALL
SELECT 'loan_vintage' AS table_name, 'principal_wo' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(principal_wo) AS BIGINT) AS nulls FROM loan_vintage
UNION ALL
SELECT 'loan_vintage' AS table_name, 'interest_wo' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(interest_wo) AS BIGINT) AS nulls FROM loan_vintage
UNION ALL
SELECT 'loan_vintage' AS table_name, 'ytd_recovery' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(ytd_recovery) AS BIGINT) AS nulls FROM loan_vintage
UNION ALL
SELECT 'loan_vintage' AS table_name, 'loaded_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(loaded_at) AS BIGINT) AS nulls FROM loan_vintage
UNION ALL
SELECT 'collection_calls' AS table_name, 'business_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(business_date) AS BIGINT) AS nulls FROM collection_calls
UNION ALL
SELECT 'collection_calls' AS table_name, 'call_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(call_date) AS BIGINT) AS nulls FROM collection_calls
UNION ALL
SELECT 'collection_calls' AS table_name, 'call_time' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(call_time) AS BIGINT) AS nulls FROM collection_calls
UNION ALL
SELECT 'collection_calls' AS table_name, 'card_no' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(card_no) AS BIGINT) AS nulls FROM collection_calls
UNION ALL
SELECT 'collection_calls' AS table_name, 'dpd' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(dpd) AS BIGINT) AS nulls FROM collection_calls
UNION ALL
SELECT 'collection_calls' AS table_name, 'status' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(status) AS BIGINT) AS nulls FROM collection_calls
UNION ALL
SELECT 'collection_calls' AS table_name, 'remark' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(remark) AS BIGINT) AS nulls FROM collection_calls
UNION ALL
SELECT 'collection_calls' AS table_name, 'collector' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(collector) AS BIGINT) AS nulls FROM collection_calls
UNION ALL
SELECT 'collection_calls' AS table_name, 'phone_type' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(phone_type) AS BIGINT) AS nulls FROM collection_calls
UNION ALL
SELECT 'collection_calls' AS table_name, 'person_contacted' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(person_contacted) AS BIGINT) AS nulls FROM collection_calls
UNION ALL
SELECT 'collection_calls' AS table_name, 'campaign_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(campaign_name) AS BIGINT) AS nulls FROM collection_calls
UNION ALL
SELECT 'collection_calls' AS table_name, 'vendor_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(vendor_name) AS BIGINT) AS nulls FROM collection_calls
UNION ALL
SELECT 'notifications' AS table_name, 'notification_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(notification_id) AS BIGINT) AS nulls FROM notifications
UNION ALL
SELECT 'notifications' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(customer_id) AS BIGINT) AS nulls FROM notifications
UNION ALL
SELECT 'notifications' AS table_name, 'notification_code' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(notification_code) AS BIGINT) AS nulls FROM notifications
UNION ALL
SELECT 'notifications' AS table_name, 'notification_status' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(notification_status) AS BIGINT) AS nulls FROM notifications
UNION ALL
SELECT 'notifications' AS table_name, 'deep_link' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(deep_link) AS BIGINT) AS nulls FROM notifications
UNION ALL
SELECT 'notifications' AS table_name, 'notification_created_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(notification_created_at) AS BIGINT) AS nulls FROM notifications
UNION ALL
SELECT 'notifications' AS table_name, 'read_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(read_at) AS BIGINT) AS nulls FROM notifications
UNION ALL
SELECT 'app_events' AS table_name, 'event_time' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(event_time) AS BIGINT) AS nulls FROM app_events
UNION ALL
SELECT 'app_events' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(customer_id) AS BIGINT) AS nulls FROM app_events
UNION ALL
SELECT 'app_events' AS table_name, 'event_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(event_name) AS BIGINT) AS nulls FROM app_events
UNION ALL
SELECT 'app_events' AS table_name, 'session_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(session_id) AS BIGINT) AS nulls FROM app_events
UNION ALL
SELECT 'app_events' AS table_name, 'device_platform' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(device_platform) AS BIGINT) AS nulls FROM app_events
UNION ALL
SELECT 'app_events' AS table_name, 'event_props' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(event_props) AS BIGINT) AS nulls FROM app_events
UNION ALL
SELECT 'app_events' AS table_name, 'ingested_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(ingested_at) AS BIGINT) AS nulls FROM app_events
UNION ALL
SELECT 'campaign_messages' AS table_name, 'event_ts' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(event_ts) AS BIGINT) AS nulls FROM campaign_messages
UNION ALL
SELECT 'campaign_messages' AS table_name, 'event_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(event_date) AS BIGINT) AS nulls FROM campaign_messages
UNION ALL
SELECT 'campaign_messages' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(customer_id) AS BIGINT) AS nulls FROM campaign_messages
UNION ALL
SELECT 'campaign_messages' AS table_name, 'channel' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(channel) AS BIGINT) AS nulls FROM campaign_messages
UNION ALL
SELECT 'campaign_messages' AS table_name, 'event_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(event_name) AS BIGINT) AS nulls FROM campaign_messages
UNION ALL
SELECT 'campaign_messages' AS table_name, 'campaign_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(campaign_name) AS BIGINT) AS nulls FROM campaign_messages
UNION ALL
SELECT 'campaign_messages' AS table_name, 'campaign_type' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(campaign_type) AS BIGINT) AS nulls FROM campaign_messages
UNION ALL
SELECT 'campaign_messages' AS table_name, 'message_status' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(message_status) AS BIGINT) AS nulls FROM campaign_messages
UNION ALL
SELECT 'campaign_messages' AS table_name, 'delivered_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(delivered_at) AS BIGINT) AS nulls FROM campaign_messages
UNION ALL
SELECT 'campaign_messages' AS table_name, 'read_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(read_at) AS BIGINT) AS nulls FROM campaign_messages
UNION ALL
SELECT 'model_scores' AS table_name, 'primary_key' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(primary_key) AS BIGINT) AS nulls FROM model_scores
UNION ALL
SELECT 'model_scores' AS table_name, 'flag_takeup' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(flag_takeup) AS BIGINT) AS nulls FROM model_scores
UNION ALL
SELECT 'model_scores' AS table_name, 'split_tagging' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(split_tagging) AS BIGINT) AS nulls FROM model_scores
UNION ALL
SELECT 'model_scores' AS table_name, 'scores' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(scores) AS BIGINT) AS nulls FROM model_scores
UNION ALL
SELECT 'model_scores' AS table_name, 'scores_bin' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(scores_bin) AS BIGINT) AS nulls FROM model_scores
UNION ALL
SELECT 'model_scores' AS table_name, 'model_run' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(model_run) AS BIGINT) AS nulls FROM model_scores
UNION ALL
SELECT 'model_scores' AS table_name, 'f_txn_cnt_1m' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(f_txn_cnt_1m) AS BIGINT) AS nulls FROM model_scores
UNION ALL
SELECT 'model_scores' AS table_name, 'f_avg_balance_3m' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(f_avg_balance_3m) AS BIGINT) AS nulls FROM model_scores
UNION ALL
SELECT 'model_scores' AS table_name, 'f_days_since_last_txn' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(f_days_since_last_txn) AS BIGINT) AS nulls FROM model_scores
UNION ALL
SELECT 'model_scores' AS table_name, 'f_app_sessions_1m' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(f_app_sessions_1m) AS BIGINT) AS nulls FROM model_scores
UNION ALL
SELECT 'model_scores' AS table_name, 'f_prev_offers_not_taken' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(f_prev_offers_not_taken) AS BIGINT) AS nulls FROM model_scores
UNION ALL
SELECT 'model_scores' AS table_name, 'f_limit_utilization' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(f_limit_utilization) AS BIGINT) AS nulls FROM model_scores
UNION ALL
SELECT 'model_scores' AS table_name, 'f_age_years' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(f_age_years) AS BIGINT) AS nulls FROM model_scores
UNION ALL
SELECT 'model_scores' AS table_name, 'f_tenure_months' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(f_tenure_months) AS BIGINT) AS nulls FROM model_scores
UNION ALL
SELECT 'account_balances' AS table_name, 'full_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(full_date) AS BIGINT) AS nulls FROM account_balances
UNION ALL
SELECT 'account_balances' AS table_name, 'account_number' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(account_number) AS BIGINT) AS nulls FROM account_balances
UNION ALL
SELECT 'account_balances' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(customer_id) AS BIGINT) AS nulls FROM account_balances
UNION ALL
SELECT 'account_balances' AS table_name, 'customer_source' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(customer_source) AS BIGINT) AS nulls FROM account_balances
UNION ALL
SELECT 'account_balances' AS table_name, 'account_type' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(account_type) AS BIGINT) AS nulls FROM account_balances
UNION ALL
SELECT 'account_balances' AS table_name, 'account_category' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(account_category) AS BIGINT) AS nulls FROM account_balances
UNION ALL
SELECT 'account_balances' AS table_name, 'currency_code' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(currency_code) AS BIGINT) AS nulls FROM account_balances
UNION ALL
SELECT 'account_balances' AS table_name, 'total_balance' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(total_balance) AS BIGINT) AS nulls FROM account_balances
UNION ALL
SELECT 'account_balances' AS table_name, 'product_subtype' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(product_subtype) AS BIGINT) AS nulls FROM account_balances
UNION ALL
SELECT 'account_balances' AS table_name, 'interest_rate' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(interest_rate) AS BIGINT) AS nulls FROM account_balances
UNION ALL
SELECT 'account_balances' AS table_name, 'tenor' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(tenor) AS BIGINT) AS nulls FROM account_balances
UNION ALL
SELECT 'account_balances' AS table_name, 'automatic_rollover' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(automatic_rollover) AS BIGINT) AS nulls FROM account_balances
UNION ALL
SELECT 'account_balances' AS table_name, 'is_early_redemption' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(is_early_redemption) AS BIGINT) AS nulls FROM account_balances
UNION ALL
SELECT 'bank_transactions' AS table_name, 'transaction_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(transaction_id) AS BIGINT) AS nulls FROM bank_transactions
UNION ALL
SELECT 'bank_transactions' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(customer_id) AS BIGINT) AS nulls FROM bank_transactions
UNION ALL
SELECT 'bank_transactions' AS table_name, 'account_number' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(account_number) AS BIGINT) AS nulls FROM bank_transactions
UNION ALL
SELECT 'bank_transactions' AS table_name, 'transaction_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(transaction_date) AS BIGINT) AS nulls FROM bank_transactions
UNION ALL
SELECT 'bank_transactions' AS table_name, 'transaction_datetime' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(transaction_datetime) AS BIGINT) AS nulls FROM bank_transactions
UNION ALL
SELECT 'bank_transactions' AS table_name, 'transaction_amount' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(transaction_amount) AS BIGINT) AS nulls FROM bank_transactions
UNION ALL
SELECT 'bank_transactions' AS table_name, 'debit_credit_flag' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(debit_credit_flag) AS BIGINT) AS nulls FROM bank_transactions
UNION ALL
SELECT 'bank_transactions' AS table_name, 'transaction_category' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(transaction_category) AS BIGINT) AS nulls FROM bank_transactions
UNION ALL
SELECT 'bank_transactions' AS table_name, 'non_idr_transaction_amount_currency' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(non_idr_transaction_amount_currency) AS BIGINT) AS nulls FROM bank_transactions
UNION ALL
SELECT 'bank_transactions' AS table_name, 'non_idr_transaction_amount' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(non_idr_transaction_amount) AS BIGINT) AS nulls FROM bank_transactions
UNION ALL
SELECT 'bank_transactions' AS table_name, 'exchange_rate' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(exchange_rate) AS BIGINT) AS nulls FROM bank_transactions
)
SELECT *, 100.0 * (rows - nulls) / rows AS pct_filled FROM x
