"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siteseer.operators.series import BLOCK_ROWS_CONF_KEY
from siteseer.sources import staging
from siteseer.sources.store import read_stored
from siteseer.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
ORIGIN = datetime(2025, 1, 3, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return ORIGIN + timedelta(seconds=seconds)


@contextmanager
def setting(spark: SparkSession, name: str, value: int | bool) -> Iterator[None]:
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def block_rows(spark: SparkSession, num_rows: int) -> AbstractContextManager[None]:
    return setting(spark, BLOCK_ROWS_CONF_KEY, num_rows)


@contextmanager
def stopping_before(table_name: str, write: int = 1) -> Iterator[None]:
    """Inject a failure before the table's nth write (``write``, 1-based) is published, and assert it is raised."""
    original_publish = staging.publish
    write_counter = itertools.count(1)

    def publish_or_fail(spark: SparkSession, staging_path: str, path: str, *args):
        if path.endswith(f"/{table_name}") and next(write_counter) == write:
            raise OSError("a stop made up for the test")
        original_publish(spark, staging_path, path, *args)

    with patch.object(staging, "publish", publish_or_fail), pytest.raises(
        Exception, match="a stop made up"
    ):
        yield


def arrow_table(name: str, records: list[dict]) -> pa.Table:
    """Build the named input table from dictionaries, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, records), SCHEMAS[name])


def stored(spark: SparkSession, path: Path) -> DataFrame:
    return read_stored(spark, str(path))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    selected_df = df.select(*(columns or df.columns))
    return [
        tuple(record.values())
        for record in selected_df.orderBy(*selected_df.columns).toArrow().to_pylist()
    ]


def column(df: DataFrame, name: str, order_by: str | list[str]) -> list:
    return df.orderBy(order_by).select(name).toArrow()[name].to_pylist()


def run_sql(sql: str, folder: Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{folder / name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that two tables are equal, ignoring row order. Floating-point values may differ by ``tolerance``."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            name,
            tolerance,
        )


def _assert_same_values(
    actual: pa.Array, expected: pa.Array, name: str, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert (
            pc.list_value_length(actual).to_pylist()
            == pc.list_value_length(expected).to_pylist()
        ), name
        _assert_same_values(actual.flatten(), expected.flatten(), name, tolerance)
    elif pa.types.is_floating(actual.type):
        arrays = [
            values.to_numpy(zero_copy_only=False) for values in (actual, expected)
        ]
        np.testing.assert_allclose(
            *arrays, rtol=tolerance, atol=tolerance, err_msg=name
        )
    else:
        assert actual.type == expected.type or pa.types.is_timestamp(
            actual.type
        ), f"{name}: types differ"
        assert actual.equals(
            expected.cast(actual.type)
        ), f"{name}: {actual.diff(expected.cast(actual.type))[:500]}"
