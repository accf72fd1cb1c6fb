"""A Spark session configured for the CRM jobs.

Settings that matter at cluster scale:

* adaptive execution re-plans joins and aggregates from runtime sizes: it broadcasts a
  join side found to be small, coalesces small shuffle partitions, and splits skewed
  partitions (one customer account can hold a large share of all deals);
* advisory partition size keeps shuffle partitions near 128 MB whatever the data size;
* a RocksDB state store keeps streaming de-duplication state on local disk rather than
  in executor memory;
* checkpoint files that no plan references any more are removed by Spark's cleaner, so
  the shared checkpoint folder does not grow with every job.

Existing settings of the cluster, such as ``spark.checkpoint.dir``, are left alone.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def create_session(app_name: str = "dealcraft", master: str | None = None) -> SparkSession:
    """Get or create a session with the job settings (cluster settings take precedence)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
