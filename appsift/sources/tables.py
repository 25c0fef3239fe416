"""Reading the capture and crawl-state tables.

Every table is a Parquet dataset named after it under one folder
(``<folder>/<name>.parquet``).  Tables written by this library (appended IDs,
settled records, rejects) live under a separate, writable state folder, one
sub-folder per table and one partition per batch, so re-running a batch
overwrites its own output and nothing else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RESPONSE_COLUMNS = [
    "response_id", "request_id", "kind", "app_ids", "country", "language",
    "url", "http_status", "body", "fetched_at",
]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def responses(spark: SparkSession, folder: str) -> DataFrame:
    """The captured responses as stored, copies included.

    Parsing happens map-side on the scan's partitions; jobs collapse copies
    after extraction, on narrow rows.
    """
    return read_table(spark, folder, "responses")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared ``spark.checkpoint.dir``.

    Jobs write durable intermediate tables and stream checkpoints there, so a
    lost executor never takes state with it.  On a cluster the setting must
    name storage that every node can reach (see ``ensure_checkpoint_dir``).
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return os.path.join(base, *parts)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` on any Hadoop file system (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def batch_paths(spark: SparkSession, folder: str, exclude: str | None = None) -> list[str]:
    """Paths of the ``batch=<id>`` partitions of a state table, optionally leaving one batch out."""
    names = [n for n in list_dir(spark, folder) if n.startswith("batch=") and n != exclude]
    return [folder.rstrip("/") + "/" + n for n in names]


def write_batch(df: DataFrame, folder: str, batch_id: str) -> str:
    """Write ``df`` as the ``batch=<id>`` partition of a state table, replacing only that batch."""
    path = os.path.join(folder, f"batch={batch_id}")
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir``.

    Only a local-mode session with no setting gets a scratch folder of its
    own (there the local disk is the whole cluster); a cluster session must
    name shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        import tempfile
        configured = tempfile.mkdtemp(prefix="appsift-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    import uuid
    ensure_checkpoint_dir(spark)
    return work_dir(spark, "runs", f"{job}-{uuid.uuid4().hex[:12]}")


class StateTables:
    """The given tables plus what jobs appended to them, batch by batch.

    ``read(name)`` is the base table unioned with every appended batch under
    ``state_dir/name``; ``append(name, df, batch)`` writes one batch,
    replacing an earlier write of the same batch, so a replayed job never
    appends twice.
    """

    def __init__(self, spark: SparkSession, base_dir: str, state_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self.state_dir = state_dir

    def read(self, name: str, before: str | None = None) -> DataFrame:
        """Base rows plus appended batches (only batches other than ``before``, if given).

        A replayed batch passes its own id as ``before`` so it never sees its
        earlier, partial output.
        """
        base = read_table(self.spark, self.base_dir, name)
        added = self.appended(name, base.schema, before)
        return base if added is None else base.unionByName(added.select(*base.columns))

    def appended(self, name: str, schema=None, before: str | None = None) -> DataFrame | None:
        """Every appended batch of a table (but ``before``), or None when there is none."""
        folder = os.path.join(self.state_dir, name)
        paths = batch_paths(self.spark, folder, exclude=f"batch={before}")
        if not paths:
            return None
        reader = self.spark.read.option("basePath", folder)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def append(self, name: str, df: DataFrame, batch: str) -> str:
        return write_batch(df, os.path.join(self.state_dir, name), batch)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a derived table (replacing it) and return it read back."""
        path = os.path.join(self.state_dir, name)
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)
