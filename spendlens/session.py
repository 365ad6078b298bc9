"""Spark settings sized for a run of the pipeline.

The jobs rely on adaptive query execution: it coalesces small shuffle
partitions, turns sort-merge joins into broadcast joins when a side proves
small at run time, and splits skewed join partitions (a store or customer
holding a large share of the facts).  Shuffle partitions are sized from the
input so that each reduce task handles about ``target_partition_bytes``.
"""

from __future__ import annotations


def recommended_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Session settings for a run reading about ``input_bytes`` of Parquet on ``total_cores`` cores."""
    partitions = max(total_cores, -(-input_bytes // target_partition_bytes))
    # Round up to a multiple of the core count so the last wave of tasks is full.
    partitions = -(-partitions // total_cores) * total_cores
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.filterPushdown": "true",
    }


def apply_conf(spark, conf: dict[str, str]) -> None:
    """Set runtime SQL settings on an existing session."""
    for key, value in conf.items():
        spark.conf.set(key, value)
