"""Column-level data quality rules for the warehouse."""

from tallyhouse.quality.column_tests import NOT_NULL, UNIQUE, Rule
from tallyhouse.warehouse.entities import ENTITY_DIMENSIONS
from tallyhouse.warehouse.fact import FACT
from tallyhouse.warehouse.staging import STAGING_VIEWS

# Columns that must be both unique and non-null.
KEY_COLUMNS = {
    **{view: [source.key] for view, source in STAGING_VIEWS.items()},
    "dim_date": ["date_key"],
    "dim_time": ["time_key"],
    "dim_location": ["location_key"],
    "dim_channel": ["channel_key", "channel_name"],
    "dim_payment_method": ["payment_method_key", "payment_method"],
    FACT: ["transaction_id"],
}

# Columns that must be non-null. last_updated_ts is declared for the fact table but missing from it;
# the rule is kept so that the report continues to flag the missing column.
REQUIRED_COLUMNS = {
    "stg_accounts": ["customer_id"],
    **{
        entity.name: [entity.key, "effective_from", "effective_to", "current_flag"]
        for entity in ENTITY_DIMENSIONS
    },
    FACT: [
        "date_key",
        "time_key",
        "customer_id",
        "account_id",
        "merchant_id",
        "channel_key",
        "location_key",
        "payment_method_key",
        "amount",
        "ingestion_ts",
        "last_updated_ts",
    ],
}

WAREHOUSE_RULES = tuple(
    Rule(model, column, rule_type)
    for model_cols, rule_type in (
        (KEY_COLUMNS, UNIQUE),
        (KEY_COLUMNS, NOT_NULL),
        (REQUIRED_COLUMNS, NOT_NULL),
    )
    for model, columns in model_cols.items()
    for column in columns
)
