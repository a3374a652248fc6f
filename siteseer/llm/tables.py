"""Corpus table schemas and bounded sampling for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    min_by,
    pmod,
    row_number,
    xxhash64,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def in_fold(fold: int, folds: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC-32 of its id as a string. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)


def stratified_sample(
    df: DataFrame, key_col: str, stratum_col: str, size: int
) -> DataFrame:
    """Sample up to ``size`` distinct keys with their stratum, round-robin across strata, and add a broadcast hint.

    Round-robin selection represents rare strata as well as possible. Each stratum is first reduced map-side to one key
    in each of a fixed number of hash buckets, so its size does not matter. The sample depends only on the keys.
    """
    key_hash = xxhash64(key_col)
    buckets = df.filter(col(key_col).isNotNull()).groupBy(
        stratum_col, pmod(key_hash, lit(4 * size)).alias("slot")
    )
    ranked_keys = buckets.agg(min_by(key_col, key_hash).alias(key_col)).withColumn(
        "turn", row_number().over(Window.partitionBy(stratum_col).orderBy(key_hash))
    )
    return broadcast(
        ranked_keys.orderBy("turn", key_hash, stratum_col)
        .limit(size)
        .select(key_col, stratum_col)
    )
