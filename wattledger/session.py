"""Spark session configuration, shared scratch storage and lineage truncation."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8
PYTHON_BATCH_BYTES = 4 << 20
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

# Payment dates are in UTC, overflow in monetary amounts must raise, and skewed join partitions must be split.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# A monthly close compiles several hundred codegen fragments, many repeatedly, and builds thousands of column expressions.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    # The JVM does not JIT-compile methods above this size, which the code for cleaning a wide table would exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session for a job. Master and resources come from ``spark-submit`` or ``settings``."""
    return configure(
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results. Called by every reader in this library."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    if spark.sparkContext.master.startswith("local"):
        # Spark lists each daily partition in a separate task, which is only worthwhile on remote storage.
        spark.conf.set(
            _LISTING_PARALLELISM_SETTING,
            spark.conf.get(
                _LISTING_PARALLELISM_SETTING, str(spark.sparkContext.defaultParallelism)
            ),
        )
    return spark


def limit_python_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at a few megabytes. Default batches of whole files are far larger."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", PYTHON_BATCH_BYTES)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory.

    Only local sessions fall back to a temporary directory, because executors on other machines could not access it.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattledger-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so reuse is cheap and survives executor loss."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    # Rows may contain whole files, and by default the Parquet writer buffers 100 rows before checking the page size.
    df.write.option("parquet.page.size.row.check.min", 1).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run one independent Spark job per item in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
