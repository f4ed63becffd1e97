"""Skew-resistant window operations per key: running sums, as-of joins and lag.

A window partitioned by key sorts all of a key's rows in one task. A ``Timeline`` first samples the
input to detect hot keys that would overload a task, and range-partitions each into slices of roughly
equal size. Windows then run per key and slice, and state from earlier slices is carried forward
as one pre-aggregated row. Other keys are not split and cost only a regular window.

Sampling only determines the slice boundaries. Results are exact for any choice of boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

MIN_SLICE_ROWS_SETTING = "spark.tallyhouse.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 5_000
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 20

# A key is hot once it fills this many slices, which is half of a shuffle partition.
HOT_KEY_SLICES = 2

# Limits the slice count, and therefore the size of the broadcast boundary and carry-forward tables.
MAX_SLICES = 50_000

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class Timeline:
    """Window operations partitioned by ``keys`` and ordered by ``position``, with hot keys split into slices.

    ``cuts`` has one row per hot key with up to ``most_cuts`` slice boundaries in ascending order.
    Keys are matched by hash, so all inputs must have the same key types as the sampled DataFrame.
    """

    keys: Sequence[str]
    position: str
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def sampled(cls, df: DataFrame, keys: Sequence[str], position: str) -> "Timeline":
        """Sample slice boundaries from ``df``, which only needs the same distribution as the data to process.

        A raw scan is cheaper to sample than its deduplicated or joined form, and works equally well.
        """
        spark = df.sparkSession
        initial_partitions = spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        num_partitions = int(
            initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
        )
        min_slice_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
        )
        row_count = df.count()
        rows_per_slice = max(
            min_slice_rows,
            row_count / min(num_partitions * SLICES_PER_PARTITION, MAX_SLICES),
        )
        if row_count < HOT_KEY_SLICES * rows_per_slice:
            return cls(keys, position)
        sample_df = (
            df.sample(min(1.0, SAMPLES_PER_SLICE / rows_per_slice), seed=0)
            .filter(~cls(keys, position)._is_unplaced())
            .select(F.xxhash64(*keys).alias("_key_hash"), position)
        )
        rank = F.row_number().over(Window.partitionBy("_key_hash").orderBy(position))
        boundaries = (
            sample_df.withColumn("_rank", rank)
            .filter(F.col("_rank") % SAMPLES_PER_SLICE == 0)
            .groupBy("_key_hash")
            .agg(
                F.sort_array(F.collect_set(position)).alias("_cuts"),
                F.count("*").alias("_slices"),
            )
            .filter(F.col("_slices") >= HOT_KEY_SLICES)
            .drop("_slices")
            .toArrow()
        )
        if not boundaries.num_rows:
            return cls(keys, position)
        return cls(
            keys,
            position,
            spark.createDataFrame(boundaries),
            max(map(len, boundaries["_cuts"])),
        )

    def running_sums(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace each of ``columns`` with its running sum per key, ordered by position.

        Ties are included and null values count as zero. Rows with a null key or position get null.
        """
        sliced_df = self._sliced(df)
        window, zero = self._slice_so_far(), F.lit(0)
        result = self._with_ties_spread(sliced_df).withColumns(
            {
                column: F.when(~F.col("_on_cut"), F.sum(column).over(window))
                for column in columns
            }
        )
        totals = {column: F.coalesce(column, zero) for column in columns}
        if self.cuts is not None:
            carry_exprs = {f"_carried_{column}": F.col(column) for column in columns}
            result = self._with_carried(result, sliced_df, carry_exprs, F.sum)
            for column in columns:
                totals[column] += F.coalesce(f"_carried_{column}", zero)
        has_key_and_position = ~self._is_unplaced()
        masked_totals = {
            column: F.when(has_key_and_position, total)
            for column, total in totals.items()
        }
        return result.withColumns(masked_totals).select(*df.columns)

    def latest_state(
        self, df: DataFrame, states_df: DataFrame, state_col: str
    ) -> DataFrame:
        """As-of join each row to its key's maximum ``state_col`` at or before the row's position.

        ``states_df`` must contain the keys, the position column and ``state_col``.
        """
        if df.select(*self.keys).dtypes != states_df.select(*self.keys).dtypes:
            raise TypeError("the rows and the states must have keys of the same types")
        states_df = states_df.select(*self.keys, self.position, state_col).filter(
            ~self._is_unplaced()
        )
        flagged_df = df.withColumn("_wanted", F.lit(True))
        combined_df = self._sliced(
            flagged_df.unionByName(states_df, allowMissingColumns=True)
        )
        running_max = F.max(state_col).over(self._slice_so_far())
        result = (
            self._with_ties_spread(combined_df)
            .withColumn(state_col, running_max)
            .filter("_wanted")
        )
        if self.cuts is not None:
            carry_exprs = {"_carried": F.col(state_col)}
            result = self._with_carried(
                result, self._sliced(states_df), carry_exprs, F.max
            )
            result = result.withColumn(state_col, F.greatest(state_col, "_carried"))
        return result.select(*df.columns, state_col)

    def with_previous(
        self, df: DataFrame, columns: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add a struct ``output_col`` with the previous row's position and ``columns`` (null for a key's first row).

        Keys and positions must be non-null, and positions must be unique within a key.
        """
        sliced_df = self._sliced(df)
        state = F.struct(self.position, *columns)
        window = Window.partitionBy(*self.keys, "_slice").orderBy(self.position)
        result = sliced_df.withColumn(output_col, F.lag(state).over(window))
        if self.cuts is not None:
            result = self._with_carried(result, sliced_df, {"_carried": state}, F.max)
            result = result.withColumn(output_col, F.coalesce(output_col, "_carried"))
        return result.select(*df.columns, output_col)

    def _is_unplaced(self) -> Column:
        has_null = F.col(self.position).isNull()
        for key in self.keys:
            has_null |= F.col(key).isNull()
        return has_null

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add ``_slice`` (number of the key's boundaries below the position) and the boundary flag ``_on_cut``."""
        df = df.withColumns({"_slice": F.lit(0), "_on_cut": F.lit(False)})
        if self.cuts is None:
            return df
        position = F.col(self.position)
        slice_index = F.col("_slice")
        join_condition = F.xxhash64(*self.keys) == F.col("_key_hash")
        df = df.join(F.broadcast(self.cuts), join_condition, "left")
        # Binary search over the boundaries, unrolled into one projection per iteration.
        for power in reversed(range(self.most_cuts.bit_length())):
            step = 1 << power
            is_past_boundary = F.get("_cuts", slice_index + step - 1) < position
            df = df.withColumn(
                "_slice", slice_index + F.when(is_past_boundary, step).otherwise(0)
            )
        is_on_boundary = F.coalesce(
            F.get("_cuts", slice_index) == position, F.lit(False)
        )
        boundary_cols = {"_on_cut": is_on_boundary, "_cut_count": F.array_size("_cuts")}
        return df.withColumns(boundary_cols).drop("_key_hash", "_cuts")

    def _with_ties_spread(self, sliced_df: DataFrame) -> DataFrame:
        """Salt rows that do not depend on the rest of their window, so unbounded ties cannot cause skew.

        These are rows with a null key or position, and rows exactly on a boundary, whose result is
        just the value carried into the next slice. A very frequent position becomes a boundary.
        """
        should_salt = F.col("_on_cut") | self._is_unplaced()
        return sliced_df.withColumns(
            {
                "_slice": F.col("_slice") + F.col("_on_cut").cast("int"),
                "_salt": F.when(should_salt, F.spark_partition_id()).otherwise(-1),
            }
        )

    def _slice_so_far(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice", "_salt").orderBy(self.position)

    def _with_carried(
        self,
        df: DataFrame,
        sliced_df: DataFrame,
        carry_exprs: Mapping[str, Column],
        agg_func: Aggregate,
    ) -> DataFrame:
        """Add ``carry_exprs`` to ``df``, aggregated over the key's earlier slices in ``sliced_df``."""
        slice_aggregates = (
            sliced_df.filter(F.col("_cut_count").isNotNull() & ~self._is_unplaced())
            .groupBy(*self.keys, "_slice", "_cut_count")
            .agg(*(agg_func(expr).alias(name) for name, expr in carry_exprs.items()))
        )
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        # Forward-fill each running aggregate across empty slices, through the next non-empty one.
        fill_end_slice = F.coalesce(
            F.lead("_slice").over(window), F.col("_cut_count") + 1
        )
        carry_df = slice_aggregates.select(
            *self.keys,
            F.sequence(F.col("_slice") + 1, fill_end_slice).alias("_slice"),
            *(agg_func(F.col(name)).over(window).alias(name) for name in carry_exprs),
        ).withColumn("_slice", F.explode("_slice"))
        return df.join(F.broadcast(carry_df), [*self.keys, "_slice"], "left")
