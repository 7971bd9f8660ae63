"""Session settings the jobs are designed for on a large cluster.

Apply them when building the session (they are not set by the jobs
themselves, so a cluster's own settings always win):

    builder = SparkSession.builder
    for key, value in LARGE_CLUSTER_CONF.items():
        builder = builder.config(key, value)
"""

from __future__ import annotations

LARGE_CLUSTER_CONF = {
    # adaptive execution: coalesce small shuffle partitions, split skewed ones,
    # turn joins into broadcasts only when the runtime size is small
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    # start wide and let adaptive execution coalesce; size scan splits to the tasks
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    # stream de-duplication and per-session state can outgrow memory
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
}
