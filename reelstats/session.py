"""Spark settings for running the ratings jobs on large inputs.

``recommended_conf`` lists settings that the jobs are designed around;
``build_session`` applies them on top of whatever the cluster already sets.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Re-plan at run time from measured sizes: coalesce small shuffle
    # partitions, split skewed join partitions (hot movies and users), and turn
    # a join into a broadcast join when one side proves small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Scan splits of about one HDFS block.
    "spark.sql.files.maxPartitionBytes": "128m",
    # Epoch seconds become calendar days and months in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Streaming deduplication and aggregation state can grow large; keep it
    # in RocksDB on local disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Arrow batches for the one pandas step (movie-pair block products).
    "spark.sql.execution.arrow.maxRecordsPerBatch": "100000",
}


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    """The recommended settings, with an initial shuffle partition count if given.

    Size ``shuffle_partitions`` so that an initial partition holds a few
    hundred megabytes at the expected input size; adaptive execution then
    coalesces partitions that turn out small.
    """
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def build_session(
    app_name: str = "reelstats",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: Mapping[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings (``extra`` overrides them)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**recommended_conf(shuffle_partitions), **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
