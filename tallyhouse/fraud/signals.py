"""Fraud signals derived from related transactions. All functions take current transaction versions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.geo import distance_km, is_valid_coordinate
from tallyhouse.functions.times import HOUR, MINUTE, SECOND, elapsed, duration_to_micros
from tallyhouse.operators.latest import first_per_key
from tallyhouse.operators.timeline import Timeline
from tallyhouse.operators.trailing import WindowTerm, build_window_deltas
from tallyhouse.sources.schemas import APPROVED
from tallyhouse.sources.scratch import checkpoint_df
from tallyhouse.warehouse.measures import EVENT_TIME_COLUMN, Measure, compute_measures

# An airliner's speed, and a minimum distance large enough to rule out geolocation error.
MAX_TRAVEL_SPEED_KMH = 900
MIN_TRAVEL_DISTANCE_KM = 100

LABEL_LOOKBACK = timedelta(days=90)

DEVICE_DISTINCT_CARDS = Measure(
    "cards_1h", "device_id", HOUR, ("card_number_masked",), counts_distinct=True
)
DEVICE_VELOCITY = Measure("attempts_1h", "device_id", HOUR)
DEVICE_DECLINES = Measure(
    "declines_1h",
    "device_id",
    HOUR,
    inputs=("processor_response_code",),
    terms=lambda: {
        "declines": (F.col("processor_response_code") != APPROVED).cast("int")
    },
    result=lambda sums: sums["declines"],
)
CARD_TESTING_THRESHOLD = 3


def _add_previous_row(
    df: DataFrame, key: str, columns: list[str], sampling_df: DataFrame
) -> DataFrame:
    """Add the ``previous`` row per key as a struct and the ``gap_seconds`` to it, ordered by time and ID."""
    sort_key = F.struct(
        F.unix_micros(EVENT_TIME_COLUMN).alias("micros"), "transaction_id"
    )
    timeline = Timeline.sampled(
        sampling_df.withColumn("_place", sort_key), [key], "_place"
    )
    lagged_df = timeline.with_previous(
        df.withColumn("_place", sort_key),
        ["transaction_id", EVENT_TIME_COLUMN, *columns],
        "previous",
    )
    return lagged_df.withColumns(
        {
            "previous_transaction_id": F.col("previous.transaction_id"),
            "gap_seconds": elapsed(f"previous.{EVENT_TIME_COLUMN}", EVENT_TIME_COLUMN),
        }
    )


def detect_impossible_travel(
    transactions: DataFrame, distributed_like: DataFrame | None = None
) -> DataFrame:
    """Return transactions too far from the customer's last valid location to reach in the elapsed time."""

    def select_valid_locations(df: DataFrame) -> DataFrame:
        aliases = {"transaction_location_lat": "lat", "transaction_location_lon": "lon"}
        locations = df.select(
            "transaction_id", "customer_id", EVENT_TIME_COLUMN, *aliases
        ).dropna()
        return locations.withColumnsRenamed(aliases).filter(
            is_valid_coordinate(F.col("lat"), F.col("lon"))
        )

    sampling_df = select_valid_locations(distributed_like or transactions)
    lagged_df = _add_previous_row(
        select_valid_locations(transactions), "customer_id", ["lat", "lon"], sampling_df
    )
    distance = distance_km(*map(F.col, ("previous.lat", "previous.lon", "lat", "lon")))
    max_distance = F.col("gap_seconds") * MAX_TRAVEL_SPEED_KMH / (HOUR / SECOND)
    return lagged_df.filter(
        distance > F.greatest(max_distance, F.lit(MIN_TRAVEL_DISTANCE_KM))
    ).select(
        "transaction_id",
        "previous_transaction_id",
        "customer_id",
        distance.alias("distance_km"),
        "gap_seconds",
    )


def detect_duplicate_charges(
    transactions: DataFrame,
    max_gap: timedelta = MINUTE,
    distributed_like: DataFrame | None = None,
) -> DataFrame:
    """Return approved purchases that repeat an account, merchant, amount and currency within ``max_gap``."""

    def select_approved_purchases(df: DataFrame) -> DataFrame:
        charge_key = F.struct("account_id", "merchant_id", "amount", "currency")
        return (
            df.filter("transaction_type = 'purchase' AND amount > 0")
            .filter(F.col("processor_response_code") == APPROVED)
            .dropna(subset=["account_id", "merchant_id", EVENT_TIME_COLUMN])
            .select("transaction_id", EVENT_TIME_COLUMN, charge_key.alias("charge"))
        )

    sampling_df = select_approved_purchases(distributed_like or transactions)
    lagged_df = _add_previous_row(
        select_approved_purchases(transactions), "charge", [], sampling_df
    )
    return lagged_df.filter(F.col("gap_seconds") <= max_gap / SECOND).select(
        "transaction_id",
        "previous_transaction_id",
        "charge.account_id",
        "charge.merchant_id",
        "charge.amount",
        "gap_seconds",
    )


def detect_card_testing(
    transactions: DataFrame,
    threshold: int = CARD_TESTING_THRESHOLD,
    distributed_like: DataFrame | None = None,
) -> DataFrame:
    """Return transactions whose device reached ``threshold`` distinct cards or declines in the trailing hour."""
    measures = [DEVICE_DISTINCT_CARDS, DEVICE_DECLINES, DEVICE_VELOCITY]
    id_columns = ("transaction_id", "device_id", EVENT_TIME_COLUMN)
    device_counts = compute_measures(
        transactions, measures, id_columns, distributed_like
    )
    return device_counts.filter(
        F.greatest(DEVICE_DISTINCT_CARDS.name, DEVICE_DECLINES.name) >= threshold
    )


def get_first_decided_labels(labels: DataFrame) -> DataFrame:
    """Return each transaction's earliest decided label, breaking ties in favor of fraud."""
    non_null_labels = labels.select(
        "transaction_id", "flagged_timestamp", "is_fraud"
    ).dropna()
    order_by = [F.asc("flagged_timestamp"), F.desc("is_fraud")]
    return first_per_key(
        non_null_labels.filter(F.col("is_fraud").isin(0, 1)),
        ["transaction_id"],
        order_by,
    )


def compute_merchant_fraud_rate(
    transactions: DataFrame, labels: DataFrame, lookback: timedelta = LABEL_LOOKBACK
) -> DataFrame:
    """Compute each transaction's merchant fraud rate from labels flagged in the ``lookback`` window.

    The transaction's own label and labels flagged at or after it are excluded to avoid target leakage.
    """
    projected_df = transactions.select(
        "transaction_id", "merchant_id", EVENT_TIME_COLUMN
    )
    labeled_df = checkpoint_df(
        projected_df.join(get_first_decided_labels(labels), "transaction_id", "left")
    )
    event_micros = F.unix_micros(EVENT_TIME_COLUMN)
    valid_from = F.unix_micros("flagged_timestamp") + 1
    window_micros = duration_to_micros(lookback) - 1
    count_terms = {"known_verdicts": F.lit(1), "known_frauds": F.col("is_fraud")}

    verdicts = labeled_df.dropna(subset=["merchant_id", "is_fraud"])
    deltas = build_window_deltas(
        verdicts.select("merchant_id", valid_from.alias("_at"), "is_fraud"),
        "_at",
        {name: WindowTerm(value, window_micros) for name, value in count_terms.items()},
    ).drop("is_entry", "is_fraud")
    own_verdict = F.when(
        event_micros.between(valid_from, valid_from + window_micros), F.col("is_fraud")
    )
    transaction_events = labeled_df.select(
        "transaction_id",
        "merchant_id",
        event_micros.alias("_at"),
        own_verdict.alias("_own"),
    )

    events = transaction_events.unionByName(deltas, allowMissingColumns=True)
    running_totals = Timeline.sampled(events, ["merchant_id"], "_at").running_sums(
        events, list(count_terms)
    )
    return (
        running_totals.filter(F.isnotnull("transaction_id"))
        .selectExpr(
            "transaction_id",
            "known_verdicts - CAST(_own IS NOT NULL AS int) AS known_verdicts",
            "known_frauds - coalesce(_own, 0) AS known_frauds",
        )
        .withColumn("fraud_rate", F.try_divide("known_frauds", "known_verdicts"))
    )
