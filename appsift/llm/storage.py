"""Intermediate tables written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from appsift.sources.tables import new_run_dir


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    Cuts the lineage: a lost executor costs at most the tasks that read the
    files again, and a table that several steps use is computed once.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
