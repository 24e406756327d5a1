"""SparkSession configuration for the command-line jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Unlike Spark's default encoding, this one has the statistics that let time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Messages compress well but are slow to parse, so coalescing to Spark's default 1 MB would leave cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Each Arrow batch (64 MB by default) is buffered several times, off-heap and in every Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    # A micro-batch generates more classes than the default cache holds, so every batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Jobs add no artifacts, so all sessions can share one class loader and its compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A whole-stage codegen method too large to JIT-compile runs faster as separate operators.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep keyed state and stream-stream join state on disk, and upload only each micro-batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Streaming jobs checkpoint every micro-batch; let Spark delete checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Without its native library, Hadoop forks a process for most local file operations. These options need far fewer.
LOCAL_OPTIONS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    app_name: str = "airshed", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and all resource settings come from `spark-submit` or `options`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_OPTIONS, **(options or {})})
        .getOrCreate()
    )
    if spark.sparkContext.master.startswith("local"):
        for option, value in LOCAL_OPTIONS.items():
            spark.conf.set(option, spark.conf.get(option, value))
    return spark
