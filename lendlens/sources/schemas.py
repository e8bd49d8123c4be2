"""Declared schemas of the lending source tables.

Every source is read with its schema stated here rather than inferred, so a
drifted file fails at read time instead of silently changing a report.
Times that carry a zone are UTC instants (``timestamp``); local wall-clock
times are ``timestamp_ntz``; money is ``decimal(38,9)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 9)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PROP_VALUE = T.StructType(
    [
        T.StructField("bool_value", T.BooleanType(), True),
        T.StructField("int_value", T.LongType(), True),
        T.StructField("double_value", T.DoubleType(), True),
        T.StructField("string_value", T.StringType(), True),
    ]
)
EVENT_PROPS = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType(), True), T.StructField("value", PROP_VALUE, True)]),
    True,
)

SCHEMAS: dict[str, T.StructType] = {
    "loan_offers": _schema(
        ("business_date", T.DateType()),
        ("loan_offer_id", T.StringType()),
        ("customer_id", T.StringType()),
        ("offer_status", T.StringType()),
        ("product_code", T.StringType()),
        ("risk_bracket", T.StringType()),
        ("installment_initial_facility_limit", T.StringType()),
        ("overdraft_initial_facility_limit", T.StringType()),
        ("created_at", T.TimestampType()),
        ("updated_at", T.TimestampType()),
        ("expires_at", T.TimestampType()),
        ("agreement_agreed_at", T.TimestampType()),
        ("is_deleted", T.BooleanType()),
        ("event_time", T.TimestampType()),
    ),
    "bank_customers": _schema(
        ("business_date", T.DateType()),
        ("customer_id", T.StringType()),
        ("id_number", T.StringType()),
        ("customer_source", T.StringType()),
        ("customer_status", T.StringType()),
        ("customer_start_date", T.DateType()),
        ("date_of_birth", T.DateType()),
        ("partner_name", T.StringType()),
        ("province", T.StringType()),
        ("total_balance", MONEY),
    ),
    "eligibility_lists": _schema(
        ("business_date", T.DateType()),
        ("customer_id", T.StringType()),
        ("list_name", T.StringType()),
        ("category", T.StringType()),
        ("waterfall_failure_step", T.StringType()),
        ("flag_offer_upload", T.StringType()),
        ("risk_group", T.StringType()),
        ("ews_calibrated_score", T.LongType()),
        ("ews_calibrated_scores_bin", T.StringType()),
        ("product_code", T.StringType()),
    ),
    "loan_facilities": _schema(
        ("business_date", T.DateType()),
        ("facility_reference", T.StringType()),
        ("cif", T.StringType()),
        ("status", T.StringType()),
        ("facility_type", T.StringType()),
        ("plafond", MONEY),
        ("plafond_awal", MONEY),
        ("unused_amount", MONEY),
        ("start_date", T.DateType()),
        ("maturity_date", T.DateType()),
    ),
    "loan_vintage": _schema(
        ("business_date", T.DateType()),
        ("lfs_customer_id", T.StringType()),
        ("facility_reference", T.StringType()),
        ("deal_reference", T.StringType()),
        ("deal_type", T.StringType()),
        ("mob", T.LongType()),
        ("start_date", T.DateType()),
        ("facility_start_date", T.DateType()),
        ("first_due_date", T.DateType()),
        ("maturity_date", T.DateType()),
        ("plafond", MONEY),
        ("plafond_facility", MONEY),
        ("outstanding_balance", MONEY),
        ("dpd", T.LongType()),
        ("loan_status", T.StringType()),
        ("closed_date", T.DateType()),
        ("close_reason", T.StringType()),
        ("ckpn_drawn", MONEY),
        ("ckpn_undrawn", MONEY),
        ("writeoff_date", T.DateType()),
        ("principal_wo", MONEY),
        ("interest_wo", MONEY),
        ("ytd_recovery", MONEY),
        ("loaded_at", T.TimestampType()),
    ),
    "collection_calls": _schema(
        ("business_date", T.DateType()),
        ("call_date", T.StringType()),
        ("call_time", T.StringType()),
        ("card_no", T.StringType()),
        ("dpd", T.LongType()),
        ("status", T.StringType()),
        ("remark", T.StringType()),
        ("collector", T.StringType()),
        ("phone_type", T.StringType()),
        ("person_contacted", T.StringType()),
        ("campaign_name", T.StringType()),
        ("vendor_name", T.StringType()),
    ),
    "notifications": _schema(
        ("notification_id", T.StringType()),
        ("customer_id", T.StringType()),
        ("notification_code", T.StringType()),
        ("notification_status", T.StringType()),
        ("deep_link", T.StringType()),
        ("notification_created_at", T.TimestampType()),
        ("read_at", T.TimestampType()),
    ),
    "app_events": _schema(
        ("event_time", T.TimestampType()),
        ("customer_id", T.StringType()),
        ("event_name", T.StringType()),
        ("session_id", T.StringType()),
        ("device_platform", T.StringType()),
        ("event_props", EVENT_PROPS),
        ("ingested_at", T.TimestampType()),
    ),
    "campaign_messages": _schema(
        ("event_ts", T.TimestampType()),
        ("event_date", T.DateType()),
        ("customer_id", T.StringType()),
        ("channel", T.StringType()),
        ("event_name", T.StringType()),
        ("campaign_name", T.StringType()),
        ("campaign_type", T.StringType()),
        ("message_status", T.StringType()),
        ("delivered_at", T.TimestampType()),
        ("read_at", T.TimestampType()),
    ),
    "model_scores": _schema(
        ("primary_key", T.StringType()),
        ("flag_takeup", T.LongType()),
        ("split_tagging", T.StringType()),
        ("scores", T.DoubleType()),
        ("scores_bin", T.LongType()),
        ("model_run", T.StringType()),
        ("f_txn_cnt_1m", T.DoubleType()),
        ("f_avg_balance_3m", T.DoubleType()),
        ("f_days_since_last_txn", T.DoubleType()),
        ("f_app_sessions_1m", T.DoubleType()),
        ("f_prev_offers_not_taken", T.DoubleType()),
        ("f_limit_utilization", T.DoubleType()),
        ("f_age_years", T.DoubleType()),
        ("f_tenure_months", T.DoubleType()),
    ),
    "account_balances": _schema(
        ("full_date", T.DateType()),
        ("account_number", T.StringType()),
        ("customer_id", T.StringType()),
        ("customer_source", T.StringType()),
        ("account_type", T.StringType()),
        ("account_category", T.StringType()),
        ("currency_code", T.StringType()),
        ("total_balance", MONEY),
        ("product_subtype", T.StringType()),
        ("interest_rate", MONEY),
        ("tenor", T.LongType()),
        ("automatic_rollover", T.StringType()),
        ("is_early_redemption", T.BooleanType()),
    ),
    "bank_transactions": _schema(
        ("transaction_id", T.LongType()),
        ("customer_id", T.StringType()),
        ("account_number", T.StringType()),
        ("transaction_date", T.DateType()),
        ("transaction_datetime", T.TimestampNTZType()),
        ("transaction_amount", MONEY),
        ("debit_credit_flag", T.StringType()),
        ("transaction_category", T.StringType()),
        ("non_idr_transaction_amount_currency", T.StringType()),
        ("non_idr_transaction_amount", MONEY),
        ("exchange_rate", MONEY),
    ),
    "customer_profiles": _schema(
        ("customer_id", T.StringType()),
        ("updated_at", T.TimestampType()),
        ("phone_number", T.StringType()),
        ("monthly_income", MONEY),
    ),
}

# Tables of the bank's own systems, which the data-quality reports cover; profiles are what customers state themselves.
LENDING_TABLES: tuple[str, ...] = tuple(name for name in SCHEMAS if name != "customer_profiles")

# Model feature columns carried by every score shard.
FEATURE_COLUMNS: tuple[str, ...] = tuple(
    f.name for f in SCHEMAS["model_scores"].fields if f.name.startswith("f_")
)
