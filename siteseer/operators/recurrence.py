"""Linear recurrences over series of any length: ``state = transition @ previous_state + input_vector``.

Linearity allows the recurrence to run in parallel: each block of a long series is evaluated from a zero state, and the
contribution of its true initial state is added afterwards. The initial states follow a recurrence of the same form,
with one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, coalesce, col, zip_with

from siteseer.functions.windows import array_elements_sql, weighted_sum
from siteseer.operators.series import BLOCK, ROW_NO, SERIES_ID, SeriesSpec
from siteseer.operators.tensors import tensor_to_arrow, to_tensor
from siteseer.session import shuffle_partitions

STATE_COL = "state"


def linear_recurrence(
    df: DataFrame, series: SeriesSpec, input_vector: Column, transition: np.ndarray
) -> DataFrame:
    """Add row numbers and the ``state`` column. ``input_vector`` is an array of doubles and may reference ``row_no``."""

    def scan_short_series(short_df: DataFrame) -> DataFrame:
        sorted_df = short_df.withColumn(STATE_COL, input_vector).sortWithinPartitions(
            *series.keys, *series.order
        )
        return _accumulate_states(sorted_df, col(ROW_NO), transition)

    def scan_long_series(long_df: DataFrame) -> DataFrame:
        position = col(ROW_NO) % series.block_rows

        def scan_blocks(rows: DataFrame) -> DataFrame:
            blocks = rows.repartition(
                shuffle_partitions(df.sparkSession), SERIES_ID, BLOCK
            )
            return _accumulate_states(
                blocks.sortWithinPartitions(SERIES_ID, ROW_NO), position, transition
            )

        inputs = long_df.withColumn(STATE_COL, input_vector)
        block_end_states = scan_blocks(
            inputs.select(SERIES_ID, BLOCK, ROW_NO, STATE_COL)
        ).filter(position == series.block_rows - 1)
        block_transition = np.linalg.matrix_power(transition, series.block_rows)
        sorted_end_states = block_end_states.repartition(
            SERIES_ID
        ).sortWithinPartitions(SERIES_ID, BLOCK)
        carry_in = _accumulate_states(
            sorted_end_states, col(BLOCK), block_transition
        ).select(
            SERIES_ID,
            (col(ROW_NO) + 1).alias(ROW_NO),
            array(
                *[
                    weighted_sum(array_elements_sql(STATE_COL, len(row)), row)
                    for row in transition
                ]
            ).alias("_inherited"),
        )
        input_with_carry = coalesce(
            zip_with(STATE_COL, "_inherited", lambda value, carry: value + carry),
            STATE_COL,
        )
        joined = inputs.join(broadcast(carry_in), [SERIES_ID, ROW_NO], "left")
        return scan_blocks(
            joined.withColumn(STATE_COL, input_with_carry).drop("_inherited")
        )

    return series.apply(df, scan_short_series, scan_long_series)


def _accumulate_states(
    sorted_df: DataFrame, position: Column, transition: np.ndarray
) -> DataFrame:
    """Compute states from inputs with a prefix scan over sorted partitions, resetting wherever ``position`` is 0."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_state = np.zeros(len(transition))
        for batch in batches:
            states = to_tensor(batch[STATE_COL]).copy()
            positions = to_tensor(batch["_position"])
            if positions[0] > 0:
                states[0] += transition @ last_state
            # Hillis-Steele scan: each pass doubles the number of rows accumulated into each state.
            offset, transition_power = 1, transition
            while offset <= min(positions.max(), len(states) - 1):
                states[offset:] += np.where(
                    positions[offset:, None] >= offset,
                    states[:-offset] @ transition_power.T,
                    0.0,
                )
                offset = 2 * offset
                transition_power = transition_power @ transition_power
            last_state = states[-1]
            columns = {
                name: batch[name] for name in batch.schema.names if name != "_position"
            }
            yield pa.record_batch(columns | {STATE_COL: tensor_to_arrow(states)})

    return sorted_df.withColumn("_position", position).mapInArrow(
        scan_partition, sorted_df.schema.toNullable()
    )
