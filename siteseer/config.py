"""Convert a JSON configuration into job arguments.

The keys are the job's parameter names, and its type hints determine how each value is parsed:

* a table is ``{"folder": ..., "table": ...}``, ``{"exports": <folder of files>}``, ``{"stored": <output table>}``,
  ``{"csv": <folder of telemetry dumps>}`` or ``{"parquet": <path>}``; the first two accept ``"stream": true``
  and, when streaming, ``"files_per_batch"``;
* a timestamp is an ISO 8601 string, in UTC unless it has an offset;
* a settings dataclass is an object with that class's fields;
* a forecaster, trainer or network is a settings object with an additional ``kind``;
* a function, such as a checkpoint loader or a sensor, is ``"<module>:<name>"``.
"""

from __future__ import annotations

import dataclasses
import inspect
import pkgutil
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from siteseer.jobs.latency_models import load_latency_model
from siteseer.models.arima import Arima
from siteseer.models.boosting import BoostedTrees
from siteseer.models.networks import AttentionNetwork, Network, PatchNetwork
from siteseer.models.per_key import RecurrentTrainer, RidgeTrainer, Trainer
from siteseer.models.smoothing import Smoothing, forecast_naive
from siteseer.operators.forecasts import Forecaster
from siteseer.sources import dumps, exports, tables
from siteseer.sources.store import read_stored


class ConfigError(ValueError):
    """Raised when a configuration has a missing parameter, an unknown parameter or an invalid value."""


def _naive() -> Forecaster:
    return forecast_naive


def _saved(output: str) -> Forecaster:
    model = load_latency_model(SparkSession.active(), output)
    if model is None:
        raise ConfigError(f"No latency model is saved under {output}.")
    return model


_FACTORIES_BY_TYPE: dict[type, dict[str, Callable]] = {
    Forecaster: {
        "naive": _naive,
        "smoothing": Smoothing,
        "arima": Arima,
        "boosted": BoostedTrees,
        "saved": _saved,
    },
    Trainer: {"ridge": RidgeTrainer, "recurrent": RecurrentTrainer},
    Network: {"patch": PatchNetwork, "attention": AttentionNetwork},
}


def call_with_config(target: Callable, config: Mapping[str, Any]) -> Any:
    """Call a job, or instantiate a settings class, with arguments parsed from ``config``."""
    try:
        inspect.signature(target).bind(**config)
    except TypeError as error:
        raise ConfigError(f"{target.__name__}: {error}") from None
    hints = typing.get_type_hints(target)
    return target(
        **{name: _convert_value(value, hints[name]) for name, value in config.items()}
    )


def _convert_value(value: Any, hint: Any) -> Any:
    origin = typing.get_origin(hint)
    type_args = typing.get_args(hint)
    if value is None:
        return None
    if origin in (types.UnionType, typing.Union):
        return (
            value if type(value) in type_args else _convert_value(value, type_args[0])
        )
    if origin in (tuple, Sequence):
        return tuple(_convert_value(item, type_args[0]) for item in value)
    if origin is Callable:
        return pkgutil.resolve_name(value)
    if hint is DataFrame:
        return _open_table(SparkSession.active(), value)
    if hint is datetime:
        timestamp = datetime.fromisoformat(value)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    if hint in _FACTORIES_BY_TYPE:
        settings = dict(value)
        kind = settings.pop("kind", None)
        if kind not in _FACTORIES_BY_TYPE[hint]:
            raise ConfigError(
                f"A {hint.__name__.lower()} needs a kind out of {', '.join(_FACTORIES_BY_TYPE[hint])}."
            )
        return call_with_config(_FACTORIES_BY_TYPE[hint][kind], settings)
    return call_with_config(hint, value) if dataclasses.is_dataclass(hint) else value


def _read_dumps_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV dumps, failing on any skipped file or malformed line because the job has no way to report them."""
    df, bad_lines_df, skipped_files_df = dumps.scan_csv(spark, folder)
    if first_error := skipped_files_df.first() or bad_lines_df.first():
        raise ConfigError(
            f"{first_error.file_path}: {first_error.reason}. The job backfill_dumps sets such faults aside."
        )
    return df


def _open_table(spark: SparkSession, source: Any) -> DataFrame:
    match source:
        case {"folder": folder, "table": name, "stream": True}:
            return tables.stream_table(
                spark, folder, name, source.get("files_per_batch")
            )
        case {"folder": folder, "table": name}:
            return tables.read_table(spark, folder, name)
        case {"exports": folder, "stream": True}:
            return exports.stream_folder(
                spark, folder, source.get("app"), source.get("files_per_batch")
            )
        case {"exports": folder}:
            return exports.resolve_file_table(folder, source.get("app"))
        case {"stored": path}:
            return read_stored(spark, path)
        case {"csv": folder}:
            return _read_dumps_strict(spark, folder)
        case {"parquet": path}:
            return spark.read.parquet(path)
    raise ConfigError(f"{source!r} does not describe a table.")
