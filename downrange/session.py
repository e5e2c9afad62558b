"""Session configuration and shared storage for intermediate results that survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    # Optimize skewed joins even if the next step could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Objects with duplicate keys are valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming state holds every launch id seen so far and does not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# For scans of ~100 KB rows, where the default batch size of 4096 would use 400 MB per task.
WIDE_ROW_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "512"}

# For shuffle-free partition rewrites: keeps tasks evenly sized and sorts rare and small.
IN_PLACE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def set_defaults(spark: SparkSession, defaults: dict) -> None:
    """Apply defaults for config keys that are not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override settings for actions inside the block, then restore the previous values."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def session_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> AbstractContextManager:
    """Return a `session_settings` context that applies only to keys not already set."""
    missing = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return session_settings(spark, missing)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's default settings to an existing session."""
    set_defaults(spark, SESSION_DEFAULTS)
    return spark


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Build a session for the library's jobs. `master` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("downrange").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Recording the Python call site of every expression doubles the time to build a plan.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may fall back on a temporary folder: on a cluster, the other machines
    could not see it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="downrange-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory for one run's temporary tables."""
    return f"{shared_folder(spark)}/workspace-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so that all consumers read the same rows."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet to give the planner accurate size statistics in loops.

    A checkpoint inherits its plan's size estimate. Joins multiply estimates, so after a dozen
    iterations they would reach millions of digits and slow down planning.
    """
    path = new_workspace(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
