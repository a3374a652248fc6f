"""The number of rows per task stays bounded as the table grows."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from siteseer.operators.preparation import prepare_inference_table
from tests.builders import export
from tests.support import assert_same_rows, block_rows, table


def test_preparation_task_count_scales_with_row_count(spark):
    records = [
        record
        for index in range(100)
        for record in export(f"c{index}", 10, 1_000 * index)
    ]
    telemetry = table(spark, "telemetry", records)
    expected = prepare_inference_table(telemetry).toArrow()
    spark.conf.set("spark.siteseer.taskRows", 40)
    try:
        with block_rows(spark, 200):
            partitioned = (
                prepare_inference_table(telemetry)
                .withColumn("task", spark_partition_id())
                .toArrow()
            )
    finally:
        spark.conf.unset("spark.siteseer.taskRows")
    assert len(partitioned["task"].unique()) > 20
    assert_same_rows(partitioned.drop_columns("task"), expected)
