"""Categorical features for the scoring models, defined as SQL expressions over a transaction.

Numeric values are binned so that a model can learn that both very small and very large amounts are
suspicious. Every expression accepts nulls and unseen values.
"""

_MICROS_PER_TWO_HOURS = 2 * 3600 * 10**6

# Features derived from the transaction row alone.
TRANSACTION_MODEL_FEATURES = {
    "magnitude": "floor(log2(abs(amount) + 1))",
    "time_of_day": f"pmod(floor(unix_micros(transaction_timestamp) / {_MICROS_PER_TWO_HOURS}), 12)",
    "type": "lower(trim(transaction_type))",
    "channel": "lower(trim(channel))",
    "method": "lower(trim(payment_method))",
    "response": "processor_response_code",
    "category": "merchant_category_code",
    "recurring": "is_recurring",
}

# Features where rare values indicate anomalies. A rare channel or merchant category is just a preference.
BEHAVIORAL_FEATURES = {
    name: TRANSACTION_MODEL_FEATURES[name]
    for name in ("magnitude", "time_of_day", "response")
}

# Columns that identify a transaction, plus the inputs to the features above.
MODEL_INPUTS = (
    "transaction_id",
    "ingestion_timestamp",
    "amount",
    "transaction_timestamp",
    "transaction_type",
    "channel",
    "payment_method",
    "processor_response_code",
    "merchant_category_code",
    "is_recurring",
)

# Features derived from merchant and IP address attributes as of transaction time.
CONTEXT_FEATURES = {
    "risky_merchant": "high_risk_flag",
    "reputation": "floor(reputation_score / 20)",
    "proxy": "is_proxy",
    "tor": "is_tor",
    "address_risk": "floor(ip_risk_score / 20)",
    "address_abroad": "ip_country <> upper(trim(customer_location_country))",
}
