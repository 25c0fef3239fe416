"""Dataset exports: the Play and Apple app datasets from stored documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from appsift.sources.documents import apple_export, play_export
from appsift.sources.tables import new_run_dir, read_table


def _write(spark: SparkSession, df: DataFrame, out: str) -> DataFrame:
    df.write.mode("overwrite").option("compression", "zstd").parquet(out)
    return spark.read.schema(df.schema).parquet(out)


def play_apps_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     drop_without_similar: bool = False) -> DataFrame:
    """Write the 48-column Play app dataset (zstd Parquet) and return it read back."""
    out = os.path.join(out_dir or new_run_dir(spark, "play_apps_export"), "play_apps")
    return _write(spark, play_export(read_table(spark, tables_dir, "play_documents"), drop_without_similar), out)


def apple_apps_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the 30-column Apple app dataset (zstd Parquet) and return it read back."""
    out = os.path.join(out_dir or new_run_dir(spark, "apple_apps_export"), "apple_apps")
    return _write(spark, apple_export(read_table(spark, tables_dir, "apple_documents")), out)
