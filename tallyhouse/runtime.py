"""Spark session utilities: scratch storage, materialization, scoped config and concurrent jobs."""

import functools
import itertools
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Concatenate

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import TemporaryFolder

# Cleaning a whole table generates a method that exceeds HotSpot's 8,000-byte JIT compilation limit.
# With this setting Spark splits such a stage into small methods, which run about twice as fast.
CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": 8_000}

# Shuffle files are no longer needed once a result is materialized, but by default Spark keeps them
# until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MAX_CONCURRENT_JOBS = 8
_SCRATCH_SCOPE_KEY = "tallyhouse.scratch.scope"

type Store = Callable[[DataFrame], DataFrame]


@functools.cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="tallyhouse-")


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = (
        sc.getLocalProperty(_SCRATCH_SCOPE_KEY)
        or spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    )
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing ``scratch_scope`` ends, or else until the application does.
    """
    return TemporaryFolder(spark, _get_checkpoint_root(spark), purpose).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch data created inside the ``with`` block on exit.

    DataFrames may depend on that data, so write or collect them inside the block.
    """
    sc = spark.sparkContext
    folder = TemporaryFolder(spark, _get_checkpoint_root(spark), "scope")
    parent_scope = sc.getLocalProperty(_SCRATCH_SCOPE_KEY)
    sc.setLocalProperty(_SCRATCH_SCOPE_KEY, folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SCOPE_KEY, parent_scope)
        folder.remove()


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    with session_settings(rows.sparkSession, CODEGEN_CONF | _SHUFFLE_CLEANUP_CONF):
        rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and return a DataFrame that reads it back.

    This truncates lineage, survives executor loss, and gives the optimizer accurate size
    statistics, so downstream joins are planned from the actual size instead of an estimate.
    """
    return _write_and_read(
        rows, f"{create_scratch_folder(rows.sparkSession, 'step')}/rows"
    )


def keeps_only_its_result[**Rest](
    job: Callable[Concatenate[DataFrame, Rest], DataFrame],
) -> Callable[Concatenate[DataFrame, Rest], DataFrame]:
    """Decorate a job to ``materialize`` its result and delete its intermediate scratch data."""

    @functools.wraps(job)
    def wrapper(rows: DataFrame, *args: Rest.args, **kwargs: Rest.kwargs) -> DataFrame:
        folder = create_scratch_folder(rows.sparkSession, "result")
        with scratch_scope(rows.sparkSession):
            return _write_and_read(job(rows, *args, **kwargs), f"{folder}/rows")

    return wrapper


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a ``materialize`` function whose outputs are deleted when the ``with`` block exits."""
    folder = TemporaryFolder(spark, _get_checkpoint_root(spark), "steps")
    counter = itertools.count()
    try:
        yield lambda rows: _write_and_read(rows, f"{folder.path}/{next(counter)}")
    finally:
        folder.remove()


def create_rolling_store(spark: SparkSession) -> Store:
    """Return a ``materialize`` function for iterative jobs that alternates between two paths.

    Each call overwrites the result from two calls earlier.
    """
    folder = create_scratch_folder(spark, "loop")
    paths = itertools.cycle([f"{folder}/even", f"{folder}/odd"])
    return lambda rows: _write_and_read(rows, next(paths))


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize multiple DataFrames concurrently and return them in input order."""
    spark = dfs[0].sparkSession
    indices = range(len(dfs))
    return list(
        run_concurrently(spark, indices, lambda index: materialize(dfs[index])).values()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply SQL settings inside the ``with`` block and restore the previous values on exit."""
    current_conf = {key: spark.conf.get(key, None) for key in settings}
    conf_to_restore = {
        key: value for key, value in current_conf.items() if value != str(settings[key])
    }
    try:
        for key in conf_to_restore:
            spark.conf.set(key, str(settings[key]))
        yield
    finally:
        for key, value in conf_to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently[Item, Result](
    spark: SparkSession, items: Iterable[Item], job: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run one independent Spark job per item concurrently, so small tables don't leave cores idle.

    Waits for all jobs to finish before returning or raising the first failure in input order.
    """
    items = list(items)
    if len(items) < 2:
        return {item: job(item) for item in items}
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
