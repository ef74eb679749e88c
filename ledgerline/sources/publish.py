"""Publishing whole tables under a deployment target's own root."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def target_path(targets: Mapping[str, str], target: str, name: str) -> str:
    if target not in targets:
        raise KeyError(f"unknown deployment target {target!r}")
    return f"{targets[target].rstrip('/')}/{name}"


def publish_table(df: DataFrame, name: str, target: str, targets: Mapping[str, str]) -> str:
    """Replace table ``name`` in full under ``target``'s root; other targets never change."""
    path = target_path(targets, target, name)
    df.write.mode("overwrite").parquet(path)
    return path


def read_published(spark: SparkSession, name: str, target: str, targets: Mapping[str, str]) -> DataFrame:
    return spark.read.parquet(target_path(targets, target, name))
