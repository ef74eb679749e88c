"""Session settings the jobs are designed around, for a cluster or a local run.

Adaptive execution sizes shuffles from what stages actually produced, turns a
join into a broadcast only once the small side is measured, and splits skewed
join partitions (a hot customer or product). The streaming jobs keep their
aggregation state in RocksDB, which checkpoints only changed keys.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(builder: SparkSession.Builder, checkpoint_dir: str | None = None,
              shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply the settings to a session builder.

    ``checkpoint_dir`` must name shared storage on a cluster; it holds merge
    results and streaming checkpoints. ``shuffle_partitions`` is the initial
    count that adaptive execution coalesces from; size it so that the largest
    shuffle divided by it stays near the advisory partition size.
    """
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
