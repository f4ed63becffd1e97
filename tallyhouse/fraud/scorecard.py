"""The additive scorecard used by both models: a score is the sum of the points for each feature value.

A scorecard includes its own feature expressions, so batches and streams get identical scores. Its
points are stored in a lookup table with a row per value seen in training, regardless of cardinality.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import lookup_join
from tallyhouse.sources.files import Journal, write_parquet

POINTS_SCHEMA = "trait string, value string, points double"

_NULL_PLACEHOLDER = "(null)"


def format_feature_value(sql: str) -> Column:
    """Cast a feature expression to string, replacing nulls with a placeholder."""
    return F.expr(f"coalesce(CAST({sql} AS string), '{_NULL_PLACEHOLDER}')")


def build_feature_key(feature: Column, value: Column) -> Column:
    """Build a ``feature=value`` string key."""
    return F.concat(feature, F.lit("="), value)


def count_feature_values(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Count the rows per feature value, returning ``trait``, ``value`` and ``count`` columns."""
    features_df = df.select(
        *(format_feature_value(sql).alias(name) for name, sql in features.items())
    )
    return (
        features_df.unpivot([], list(features), "trait", "value")
        .groupBy("trait", "value")
        .count()
    )


@dataclass(frozen=True)
class ScorecardFeature:
    """A SQL expression over a transaction, and the default points for values not seen in training."""

    sql: str
    unseen_points: float = 0.0


@dataclass(frozen=True)
class Scorecard:
    """An additive model: features by name, a lookup table with ``POINTS_SCHEMA``, and an intercept."""

    traits: dict[str, ScorecardFeature]
    points: DataFrame
    base_points: float = 0.0

    def with_total(self, transactions: DataFrame, output_column: str) -> DataFrame:
        """Add each transaction's total points. All joins share one lookup table, which Spark builds once."""
        points = self.points.select(
            build_feature_key(F.col("trait"), F.col("value")), "points"
        ).toDF("_term", "_points")
        scored = transactions.withColumn(output_column, F.lit(self.base_points))
        for feature_name, feature in self.traits.items():
            keyed = scored.withColumn(
                "_term",
                build_feature_key(
                    F.lit(feature_name), format_feature_value(feature.sql)
                ),
            )
            total = F.col(output_column) + F.coalesce(
                "_points", F.lit(feature.unseen_points)
            )
            scored = (
                lookup_join(keyed, points, ["_term"])
                .withColumn(output_column, total)
                .drop("_term", "_points")
            )
        return scored


class VersionedModel:
    """Versioned storage for a scorecard at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._releases = Journal(spark, path)

    def exists(self) -> bool:
        return self._releases.last_number() > 0

    def save(self, model: Scorecard) -> None:
        """Save ``model`` as the current version. Earlier versions are retained."""
        points_dir = f"points-{uuid4().hex}"
        write_parquet(model.points, f"{self.path}/{points_dir}")
        features = {name: asdict(feature) for name, feature in model.traits.items()}
        metadata = {
            "traits": features,
            "points": points_dir,
            "base_points": model.base_points,
        }
        self._releases.write(self._releases.last_number() + 1, metadata)

    def load(self) -> Scorecard:
        if not (metadata := self._releases.read(self._releases.last_number())):
            raise FileNotFoundError(f"no model has been saved at {self.path}")
        features = {
            name: ScorecardFeature(**feature)
            for name, feature in metadata["traits"].items()
        }
        points = self._spark.read.schema(POINTS_SCHEMA).parquet(
            f"{self.path}/{metadata['points']}"
        )
        return Scorecard(features, points, metadata["base_points"])
