"""Spark session setup, shared scratch directories and concurrent submission of independent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from datetime import UTC, datetime
from threading import Condition

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from vitalake.sources.filesystem import remove

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
MAX_OPEN_FILES = 32

# Performance tuning only; these settings never affect results.
_DEFAULT_SPARK_CONF = {
    # The JVM does not JIT-compile larger methods. Whole-stage codegen would push the wide cleaning
    # projections over this limit, making them several times slower; this makes Spark split them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # An encoded death record compresses to under 20 bytes, so Spark's minimum 4 MB split would take
    # seconds to process and leave most cores idle on a single year's delivery.
    "spark.sql.files.openCostInBytes": "512k",
    # The registry has one partition per source file. Listing a few hundred is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "scope_folders", default=None
)
# Per session: the open file limit of each active partitioned write, and a stack that restores the config.
_active_writes: dict[SparkSession, tuple[list[int], ExitStack]] = {}
_active_writes_condition = Condition()


def create_session(
    app_name: str = "vitalake",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    return configure_session(builder.config(map=settings or {}).getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's default Spark config without overriding values that are already set."""
    for key, value in _DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def partitioned_write(
    spark: SparkSession, open_files: int = MAX_OPEN_FILES
) -> Iterator[None]:
    """Enable concurrent output writers, so each task keeps one file open per partition instead of sorting.

    A compressed input split is many times larger in memory, so the sort would spill all of it.
    Once a task exceeds ``open_files``, it sorts the remaining rows by partition columns only; pass 0
    if row order must be preserved. The config is session-wide, so writes with the same limit run
    concurrently, while a write with a different limit blocks until they finish.
    """
    with _active_writes_condition:
        _active_writes_condition.wait_for(
            lambda: spark not in _active_writes
            or open_files in _active_writes[spark][0]
        )
        active_limits, exit_stack = _active_writes.setdefault(spark, ([], ExitStack()))
        if not active_limits:
            exit_stack.enter_context(
                overridden(
                    spark, {"spark.sql.maxConcurrentOutputFileWriters": str(open_files)}
                )
            )
        active_limits.append(open_files)
    try:
        yield
    finally:
        with _active_writes_condition:
            active_limits.pop()
            if not active_limits:
                del _active_writes[spark]
                _active_writes_condition.notify_all()
                exit_stack.close()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which must be accessible to all executors.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vitalake-"))
        checkpoint_dir = sc.getCheckpointDir()
    path = f"{checkpoint_dir.rstrip('/')}/vitalake/{prefix}-{uuid.uuid4().hex}"
    if (scratch_paths := _scoped_scratch_paths.get()) is not None:
        scratch_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch directories created in this context and delete them on exit.

    Any data needed afterwards must be written elsewhere first.
    """
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            remove(spark, path)


def map_concurrently[K, V](
    spark: SparkSession, job: Callable[[K], V], items: Iterable[K]
) -> dict[K, V]:
    """Run ``job`` for each item in a thread pool and return the results keyed by item.

    This lets small tables use the task slots that a large one leaves idle. If any jobs fail, the
    first error is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent callables with :func:`map_concurrently` and return their results in order."""
    return list(map_concurrently(spark, lambda job: job(), jobs).values())


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)
