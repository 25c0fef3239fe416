"""Session settings the jobs are tuned for.

Everything is plain DataFrame code, so any session works; these settings make
skewed keys and small dimension tables cheap:

* adaptive execution re-plans joins at run time, coalesces small shuffle
  partitions and splits skewed ones (one Play app can hold a tenth of all
  captures);
* the session zone is UTC because store times are UTC instants;
* a JSON object may repeat a key (the last one counts), as the stores' own
  readers allow;
* column expressions do not record where they were written, which takes
  longer than running a job on small tables;
* broadcasting is left to the adaptive planner's size checks; no job forces
  a broadcast of a side whose size grows with the data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "appsift", **extra: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
