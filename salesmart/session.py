"""Spark session setup and performance tuning. None of these settings affect job results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even a small load opens one file per month, so parallelize it across idle cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Size Bloom filters so tens of millions of batch IDs can prune the fact table before a shuffle.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "2g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "30000000",
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": "30000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": "268435456",
    "spark.sql.optimizer.runtime.bloomFilter.maxNumBits": "268435456",
    # Listing a few years of monthly partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Prevent long-running streams from accumulating checkpoints of completed loads.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each run generates several hundred classes that the next run or micro-batch reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # There are no session-specific JARs, so codegen can skip the artifact lookup.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the call site of every column expression doubles the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` to use the one set by `spark-submit`."""
    builder = SparkSession.builder.appName("salesmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in get_local_defaults(spark).items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def get_local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return default settings tuned for local mode, or an empty dict on a cluster."""
    cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.shuffle.partitions": str(cores)} if is_local(spark) else {}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with no separate executor processes."""
    return spark.sparkContext.master.split("[")[0] == "local"
