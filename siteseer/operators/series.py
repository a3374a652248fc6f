"""Skew-aware ordered operations on series of any length.

A window partitioned by key processes a whole series in one task, which is ideal for short series but does not scale
to a hot key holding a third of the table. :class:`SeriesSpec` therefore estimates series sizes first. Short series use
a plain window. Long series are range-partitioned, sorted, numbered and split into fixed-size blocks; cross-block
context comes from a few replicated rows or from one summary row per block. Both paths produce the same rows. Only the
rows of long series are materialised.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from siteseer.functions.clock import floor_div
from siteseer.functions.numbers import all_of
from siteseer.session import materialize, materialize_columns, shuffle_partitions

# A series with more rows than this setting is split into blocks of that many rows.
BLOCK_ROWS_CONF_KEY = "spark.siteseer.blockRows"
DEFAULT_BLOCK_ROWS = 50_000

# Approximate cap on the block count; the block size grows with the table. This bounds every broadcast in this module.
MAX_BLOCKS = 65_536

# Series sizes are estimated from a sample of about this many rows per block.
_SAMPLES_PER_BLOCK = 200

ROW_NO = "row_no"
SERIES_ROWS = "series_rows"
SERIES_ID = "_series"
BLOCK = "_block"
_BLOCKS = "_blocks"

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


class RunningAggregate(NamedTuple):
    """Cumulative aggregate of ``value`` from the start of the series, or backward from its end. Ignores nulls."""

    how: Literal["sum", "min", "max", "last"]
    value: Column
    backward: bool = False

    def aggregate(self, value: Column) -> Column:
        return (
            last(value, ignorenulls=True)
            if self.how == "last"
            else getattr(F, self.how)(value)
        )

    def block_total(self) -> Column:
        if self.how != "last":
            return self.aggregate(self.value)
        agg_fn = min_by if self.backward else max_by
        return agg_fn(self.value, when(self.value.isNotNull(), col(ROW_NO)))

    def merge(self, prefix: Column, current: Column) -> Column:
        if self.how == "sum":
            return coalesce(prefix + current, current, prefix)
        return {"min": least, "max": greatest, "last": coalesce}[self.how](
            current, prefix
        )

    def frame(
        self, keys: Sequence[str], order: Sequence[str], end: int = Window.currentRow
    ) -> WindowSpec:
        ordering = [desc(name) if self.backward else asc(name) for name in order]
        return (
            Window.partitionBy(*keys)
            .orderBy(*ordering)
            .rowsBetween(Window.unboundedPreceding, end)
        )


@dataclass(frozen=True)
class SeriesSpec:
    """Describes the series in a table: partition ``keys``, sort ``order`` and which series are too long for one task.

    ``order`` must be a total order within a series. Without keys, the whole table is one series. Size estimates affect
    only the execution plan, never the result, so a ``SeriesSpec`` built from a raw table can be reused for smaller
    tables derived from it.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    block_rows: int = DEFAULT_BLOCK_ROWS
    long_keys: DataFrame | None = None
    rows: int = 0

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> SeriesSpec:
        """Detect the long series in ``df`` and estimate its row count in one pass over a sample of its key columns."""
        block_rows = int(
            df.sparkSession.conf.get(BLOCK_ROWS_CONF_KEY, str(DEFAULT_BLOCK_ROWS))
        )
        fraction = min(1.0, _SAMPLES_PER_BLOCK / block_rows)
        sample_df = df.select(*keys).sample(fraction, seed=0)
        counts_df = sample_df.groupBy(*keys).agg(F.count("*").alias("_sampled"))
        sample_stats = counts_df.agg(F.max("_sampled"), F.sum("_sampled")).first()
        max_series_rows, total_rows = (
            round((count or 0) / fraction) for count in sample_stats
        )
        if max_series_rows <= block_rows:
            return cls(tuple(keys), tuple(order), block_rows, rows=total_rows)
        block_rows = max(block_rows, math.ceil(total_rows / MAX_BLOCKS))
        num_blocks = ceil(col("_sampled") / (block_rows * fraction))
        long_keys = counts_df.select(*keys, num_blocks.alias(_BLOCKS)).filter(
            col(_BLOCKS) > 1
        )
        long_keys_with_id = materialize(
            long_keys.withColumn(SERIES_ID, monotonically_increasing_id())
        )
        return cls(tuple(keys), tuple(order), block_rows, long_keys_with_id, total_rows)

    def refine(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None
    ) -> SeriesSpec:
        """Subdivide each series of ``df`` by additional ``keys``. Skips size estimation if all series are short."""
        keys = (*self.keys, *keys)
        order = tuple(order or self.order)
        return (
            replace(self, keys=keys, order=order)
            if self.long_keys is None
            else SeriesSpec.of(df, keys, order)
        )

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def partitions(self, df: DataFrame) -> int:
        """Return the number of shuffle partitions for the estimated row count."""
        return shuffle_partitions(df.sparkSession, self.rows)

    def colocate(self, df: DataFrame) -> DataFrame:
        """Repartition by key if all series are short, so that finer groupings and later windows share one shuffle."""
        return self._by_key(df) if self.long_keys is None else df

    def number(self, df: DataFrame) -> DataFrame:
        """Add ``row_no``, the zero-based position in the series, and ``series_rows``, the length of the series."""
        return self.apply(df, lambda short_df: short_df, lambda long_df: long_df)

    def over(
        self, df: DataFrame, columns: WindowColumns, before: int = 0, after: int = 0
    ) -> DataFrame:
        """Add row numbers and window columns that read at most ``before`` preceding and ``after`` following rows."""

        def apply_blockwise(long_df: DataFrame) -> DataFrame:
            first_block = floor_div(
                greatest(col(ROW_NO) - after, lit(0)), self.block_rows
            )
            last_block = floor_div(col(ROW_NO) + before, self.block_rows)
            replicated_df = long_df.withColumn(
                "_needed_in", explode(sequence(first_block, last_block))
            )
            return (
                replicated_df.repartition(self.partitions(df), SERIES_ID, "_needed_in")
                .withColumns(
                    dict(
                        columns(
                            Window.partitionBy(SERIES_ID, "_needed_in").orderBy(ROW_NO)
                        )
                    )
                )
                .filter(col("_needed_in") == col(BLOCK))
                .drop("_needed_in")
            )

        return self.apply(
            df,
            lambda short_df: short_df.withColumns(dict(columns(self.window))),
            apply_blockwise,
        )

    def running(
        self, df: DataFrame, columns: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Add row numbers and running aggregates, whose expressions may reference ``row_no``."""

        def build_aggs(keys: Sequence[str], order: Sequence[str]) -> dict[str, Column]:
            return {
                name: agg.aggregate(agg.value).over(agg.frame(keys, order))
                for name, agg in columns.items()
            }

        def apply_blockwise(long_df: DataFrame) -> DataFrame:
            block_keys = [SERIES_ID, BLOCK]
            totals_df = long_df.groupBy(*block_keys).agg(
                *[agg.block_total().alias(name) for name, agg in columns.items()]
            )
            prefix_aggs = {
                f"_before_{name}": agg.aggregate(col(name)).over(
                    agg.frame([SERIES_ID], [BLOCK], end=-1)
                )
                for name, agg in columns.items()
            }
            block_aggs = build_aggs(block_keys, [ROW_NO])
            return (
                long_df.repartition(self.partitions(df), *block_keys)
                .join(
                    broadcast(
                        totals_df.withColumns(prefix_aggs).select(
                            *block_keys, *prefix_aggs
                        )
                    ),
                    block_keys,
                )
                .withColumns(
                    {
                        name: agg.merge(col(f"_before_{name}"), block_aggs[name])
                        for name, agg in columns.items()
                    }
                )
                .drop(*prefix_aggs)
            )

        return self.apply(
            df,
            lambda short_df: short_df.withColumns(build_aggs(self.keys, self.order)),
            apply_blockwise,
        )

    def with_totals(
        self, df: DataFrame, aggs: Mapping[str, Column], by: Sequence[str] = ()
    ) -> DataFrame:
        """Add per-series aggregates to every row, optionally grouped further by the ``by`` columns."""
        group_keys = [*self.keys, *by]
        window_aggs = {
            name: agg.over(Window.partitionBy(*group_keys))
            for name, agg in aggs.items()
        }
        if self.long_keys is None:
            return df.withColumns(window_aggs)
        short_df, long_df = self._split(df)
        summary_df = long_df.groupBy(*group_keys).agg(
            *[agg.alias(name) for name, agg in aggs.items()]
        )
        # Materialise the summary so that Spark can broadcast it if it is small, or otherwise split skewed partitions.
        return short_df.withColumns(window_aggs).unionByName(
            join_null_safe(long_df, materialize_columns(summary_df), group_keys)
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: Literal["inner", "left"] = "inner",
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Join a table of any size with a few rows per series, such as fitted models, on the series keys and ``by``.

        Long series use a salted join: their rows are hashed on ``order`` into as many buckets as the series has
        blocks, and the lookup rows are replicated to every bucket. Null keys never match.
        """
        if self.long_keys is None:
            return df.join(lookup_df, [*self.keys, *by], how)
        block_counts_df = broadcast(self.long_keys.drop(SERIES_ID))
        num_salts = coalesce(_BLOCKS, lit(1))

        def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
            return (
                join_null_safe(rows, block_counts_df, self.keys)
                .withColumn("_part", salt)
                .drop(_BLOCKS)
            )

        row_salt = pmod(xxhash64(*self.order), num_salts)
        all_salts = explode(sequence(lit(0), num_salts - 1))
        return (
            add_salt(df, row_salt)
            .join(add_salt(lookup_df, all_salts), [*self.keys, *by, "_part"], how)
            .drop("_part")
        )

    def apply(
        self,
        df: DataFrame,
        short_fn: Callable[[DataFrame], DataFrame],
        long_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Add row numbers, apply ``short_fn`` to short series and ``long_fn`` to long series, and union the results.

        ``short_fn`` receives each series whole within one partition. ``long_fn`` receives rows with ``_series`` and
        ``_block``, read from a checkpoint, so it can safely scan them more than once.
        """
        df = df.drop(ROW_NO, SERIES_ROWS)
        if self.long_keys is None:
            return short_fn(self._number_short(df))
        if not self.keys:
            return long_fn(self._number_long(df.withColumn(SERIES_ID, lit(0)))).drop(
                SERIES_ID, BLOCK
            )
        short_df, long_df = self._split(df)
        long_df = self._number_long(
            join_null_safe(long_df, broadcast(self.long_keys.drop(_BLOCKS)), self.keys)
        )
        return short_fn(self._number_short(short_df)).unionByName(
            long_fn(long_df).drop(SERIES_ID, BLOCK)
        )

    def _split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into short-series rows and checkpointed long-series rows.

        Spark pushes semi and anti joins below per-series aggregates and windows, so each side shuffles only its rows.
        """
        long_keys = broadcast(self.long_keys.select(*self.keys))
        short_df, long_df = (
            join_null_safe(df, long_keys, self.keys, how)
            for how in ("left_anti", "left_semi")
        )
        return short_df, materialize(long_df)

    def _by_key(self, df: DataFrame) -> DataFrame:
        # Windowing expands the data, so set the partition count explicitly to stop AQE from coalescing a small input.
        return df.repartition(self.partitions(df), *self.keys) if self.keys else df

    def _number_short(self, df: DataFrame) -> DataFrame:
        full_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return self._by_key(df).withColumns(
            {
                ROW_NO: row_number().over(self.window).cast("long") - 1,
                SERIES_ROWS: F.count("*").over(full_window),
            }
        )

    def _number_long(self, df: DataFrame) -> DataFrame:
        # IDs are consecutive within a sorted partition, so one offset per series and partition gives the row numbers.
        sorted_df = materialize(
            df.repartitionByRange(self.partitions(df), SERIES_ID, *self.order)
            .sortWithinPartitions(SERIES_ID, *self.order)
            .withColumns(
                {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
            )
        )
        range_stats_df = sorted_df.groupBy(SERIES_ID, "_range").agg(
            F.count("*").alias("_rows"), F.max("_id").alias("_last_id")
        )
        series_window = Window.partitionBy(SERIES_ID)
        offsets_df = range_stats_df.select(
            SERIES_ID,
            "_range",
            (
                F.sum("_rows").over(series_window.orderBy("_range"))
                - 1
                - col("_last_id")
            ).alias("_shift"),
            F.sum("_rows").over(series_window).alias(SERIES_ROWS),
        )
        row_no = col("_id") + col("_shift")
        return (
            sorted_df.join(broadcast(offsets_df), [SERIES_ID, "_range"])
            .withColumns({ROW_NO: row_no, BLOCK: floor_div(row_no, self.block_rows)})
            .drop("_range", "_id", "_shift")
        )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal. The output keeps the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def dedup_ordered(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep: Literal["first", "last"] = "first",
) -> DataFrame:
    """Deduplicate by key, keeping the first or last row in ``order``. Duplicates are combined before the shuffle."""
    agg_fn = {"first": min_by, "last": max_by}[keep]
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    aggs = [
        agg_fn(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggs).select(*df.columns)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows per key, ranked from 1.

    Spark keeps only ``limit`` rows per key on the map side (for limits up to 1000 by default), so a hot key is safe.
    """
    ranked_df = df.withColumn(
        rank, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(col(rank) <= limit)


def sort_series(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("ts",), rows: int = 0
) -> DataFrame:
    """Range-partition and sort by key and time for writing.

    The partition count is sized for ``rows`` rows. Partitions are balanced, so a hot key spans several of them.
    """
    num_partitions = shuffle_partitions(df.sparkSession, rows)
    return df.repartitionByRange(num_partitions, *keys, *order).sortWithinPartitions(
        *keys, *order
    )
