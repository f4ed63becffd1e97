"""Feature view monitoring: request coverage, online/offline skew and drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.features.definitions import FeatureView
from tallyhouse.features.store import REQUEST_TIME, FeatureStore
from tallyhouse.functions.times import SECOND, duration_to_micros, utc_date
from tallyhouse.operators.asof import as_of_join
from tallyhouse.operators.latest import latest_per_key

COVERAGE_STATUSES = ("served", "expired", "unseen", "invalid")
DRIFT_BINS = 10


def compute_daily_coverage(
    store: FeatureStore, view: FeatureView, requests_df: DataFrame
) -> DataFrame:
    """Compute daily request counts by coverage status, and the mean age of the served features."""
    joined_df = as_of_join(
        requests_df.select(*view.keys, REQUEST_TIME),
        store.history(view),
        view.keys,
        row_time=REQUEST_TIME,
        state_time=view.event_time,
        values=[view.event_time],
        name="_latest",
    )
    age_micros = F.unix_micros(REQUEST_TIME) - F.unix_micros(
        F.col("_latest")[view.event_time]
    )
    is_invalid = F.expr(
        " OR ".join(f"{name} IS NULL" for name in (*view.keys, REQUEST_TIME))
    )
    status = (
        F.when(is_invalid, "invalid")
        .when(age_micros.isNull(), "unseen")
        .when(age_micros <= duration_to_micros(view.ttl), "served")
        .otherwise("expired")
    )
    return joined_df.groupBy(utc_date(REQUEST_TIME).alias("request_date")).agg(
        F.count("*").alias("request_count"),
        *(
            F.count_if(status == name).alias(f"{name}_count")
            for name in COVERAGE_STATUSES
        ),
        F.avg(
            F.when(status == "served", age_micros / duration_to_micros(SECOND))
        ).alias("mean_age_seconds"),
    )


def compute_online_offline_skew(store: FeatureStore, view: FeatureView) -> DataFrame:
    """Compare each entity's online row with its latest offline row."""

    def select_for_comparison(df: DataFrame, side: str) -> DataFrame:
        event_time = F.col(view.event_time).alias(f"{side}_time")
        return df.select(
            *view.keys, event_time, F.struct(*view.fields).alias(f"_{side}")
        )

    online_df = select_for_comparison(store.snapshot(view).read(), "online")
    offline_df = select_for_comparison(
        latest_per_key(store.history(view), view.keys, view.precedence), "offline"
    )
    status = (
        F.when(F.isnull("online_time"), "missing_online")
        .when(F.isnull("offline_time"), "missing_offline")
        .when(F.col("online_time") < F.col("offline_time"), "online_behind")
        .when(F.col("online_time") > F.col("offline_time"), "online_ahead")
        .when(F.col("_online") != F.col("_offline"), "values_differ")
        .otherwise("equal")
    )
    joined_df = online_df.join(offline_df, list(view.keys), "full")
    return joined_df.select(
        *view.keys, "online_time", "offline_time", status.alias("status")
    )


def compute_daily_drift(
    store: FeatureStore, view: FeatureView, bins: int = DRIFT_BINS
) -> DataFrame:
    """Compute each numeric feature's daily population stability index (PSI) against its full history.

    Values are bucketed into ``bins`` equal-width bins, plus one bin for missing values. Each bin
    gets a pseudocount of 0.5, so that an empty bin doesn't make the PSI infinite.
    """
    numeric_cols = [name for name, dtype in view.fields.items() if dtype != "string"]
    values_df = (
        view.feature_rows(store.history(view))
        .select(
            utc_date(view.event_time).alias("event_date"),
            *(F.col(c).cast("double") for c in numeric_cols),
        )
        .unpivot("event_date", numeric_cols, "feature", "value")
        .withColumn("value", F.when(F.abs("value") < float("inf"), F.col("value")))
    )
    ranges_df = values_df.groupBy("feature").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    scaled = F.try_divide(
        (F.col("value") - F.col("low")) * bins, F.col("high") - F.col("low")
    )
    bin_index = F.when(F.isnull("value"), bins).otherwise(
        F.least(F.floor(scaled), F.lit(bins - 1))
    )
    bin_cols = [f"_bin_{i}" for i in range(bins + 1)]
    # Safe to broadcast: there is only one range per declared feature.
    histograms_df = (
        values_df.join(F.broadcast(ranges_df), "feature")
        .withColumn("_bin", bin_index)
        .groupBy("feature", "event_date")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(F.col("_bin") == i).alias(bin_col)
                for i, bin_col in enumerate(bin_cols)
            ),
        )
    )

    def compute_psi_term(bin_col: str) -> Column:
        window = Window.partitionBy("feature")
        smoothing_total = len(bin_cols) / 2
        actual = (F.col(bin_col) + 0.5) / (F.col("row_count") + smoothing_total)
        expected = (F.sum(bin_col).over(window) + 0.5) / (
            F.sum("row_count").over(window) + smoothing_total
        )
        return (actual - expected) * F.ln(actual / expected)

    psi = sum(map(compute_psi_term, bin_cols)).alias("stability_index")
    return histograms_df.select("feature", "event_date", "row_count", psi)
