"""Spark session configuration and helpers for truncating lineage using shared storage."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reeltally.sources.files import ScratchFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Required for correctness: dates are in UTC, and duplicate JSON keys resolve to the last value.
_REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance and memory use, so user-configured values take precedence.
_DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each Arrow batch is copied several times off-heap, and idle Python workers retain that memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # Rows expand to about 15x their on-disk size in a sort; small partitions avoid spilling.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# In local mode, small tables benefit from parallelism across cores, but 200 partitions is too
# many. Listing directories on the driver is also faster than launching a listing job.
_LOCAL_DEFAULT_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

# These can only be set at startup. A daily run compiles hundreds of distinct stages, so it needs
# a large codegen cache. It has only one user, so artifact isolation is unnecessary.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a configured session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("reeltally").config(
        map=_STARTUP_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's SQL settings to an existing session."""
    for name, value in _REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    defaults = _DEFAULT_SETTINGS | (_LOCAL_DEFAULT_SETTINGS if _is_local(spark) else {})
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the broadcast threshold. Triggers no job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def create_scratch_folder(spark: SparkSession, label: str) -> ScratchFolder:
    """Return a new scratch folder under the checkpoint directory, accessible to all executors."""
    return ScratchFolder(spark, f"{_checkpoint_root(spark)}/reeltally", label)


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Compute ``df`` once by writing it to Parquet on shared storage and reading it back.

    The result survives executor loss. Spark also gets accurate size statistics, so a join
    broadcasts it only when it is small, avoiding a shuffle of the other side. Pass ``spark``
    to read the result in a different session. The files are deleted when the enclosing
    ``temporary_scratch`` exits, or at application exit if there is none.
    """
    spark = spark or df.sparkSession
    folder = create_scratch_folder(spark, label)
    df.write.mode("errorifexists").parquet(folder.root)
    if cleanup := _cleanup.get():
        cleanup.callback(folder.remove)
    else:
        folder.remove_on_exit()
    return spark.read.schema(df.schema).parquet(folder.root)


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the folders created by ``materialize`` in this block or decorated function.

    Intended for jobs that publish all their results. DataFrames must not outlive this scope.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint.

    This is a cheaper alternative to ``materialize`` when size statistics are not needed.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_checkpoint_root(df.sparkSession))
    return df.checkpoint()


def _checkpoint_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    root = tempfile.mkdtemp(prefix="reeltally-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
