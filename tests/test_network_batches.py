"""Tests that batch aggregation for distributed training avoids unnecessary Spark stages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from siteseer.operators import tensors


def test_sum_partitions_uses_single_stage_for_few_partitions(spark):
    sc = spark.sparkContext
    df = spark.range(0, 100, 1, 4)
    sc.setJobGroup("few sums", "")
    try:
        total = tensors.sum_partitions(
            df, lambda batches: sum(ids.sum() for (ids,) in batches), 1, few=True
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    (job_id,) = sc.statusTracker().getJobIdsForGroup("few sums")
    assert (total.tolist(), len(sc.statusTracker().getJobInfo(job_id).stageIds)) == (
        [4950],
        1,
    )
