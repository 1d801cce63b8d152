"""Spark session helpers: config overrides, bounded collects and concurrent jobs."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from itertools import islice
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count

from entrymill.errors import TooManyRows

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Values set by active `overridden` blocks, newest first, followed by the session's original value.
_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_overrides_lock = threading.Lock()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks for a stage whose cost is not reflected in its input size."""
    cores = spark.sparkContext.defaultParallelism
    if is_single_machine(spark):
        return cores
    # With dynamic allocation, a cluster starts with only a few cores.
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Overrides from different threads may overlap."""
    with _overrides_lock:
        for name, value in settings.items():
            _overrides.setdefault((spark, name), [spark.conf.get(name, None)]).insert(
                0, value
            )
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _overrides_lock:
            for name, value in settings.items():
                _remove_override(spark, name, value)


def _remove_override(spark: SparkSession, name: str, value: str) -> None:
    remaining = _overrides[spark, name]
    remaining.remove(value)
    if len(remaining) == 1:
        del _overrides[spark, name]
    if remaining[0] is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, remaining[0])


def literal_column_names(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable case sensitivity and disable variable substitution.

    Column names derived from data need this: `T` and `t` stay distinct and `${name}` is left as is.
    """
    settings = {
        "spark.sql.caseSensitive": "true",
        "spark.sql.variable.substitute": "false",
    }
    return overridden(spark, settings)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """List thousands of small folders with one task per core instead of one per folder."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return overridden(spark, {config_key: str(get_parallelism(spark))})


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Yield a cached copy of `df` and unpersist it on exit.

    Partitions lost with an executor are recomputed from the source.
    """
    # Spark shares one cache among equal plans. A unique, always-true filter isolates this one.
    cached_df = df.filter(f"'{uuid.uuid4()}' IS NOT NULL").persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect job metadata to the driver, raising `TooManyRows` if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooManyRows(f"There are more than {limit} {description}")
    return rows


def in_groups(items: Iterable[Item], size: int) -> Iterator[list[Item]]:
    """Lazily split `items` into lists of at most `size` elements."""
    if size < 1:
        raise ValueError(f"A group needs room for at least one item, not {size}")
    iterator = iter(items)
    return iter(lambda: list(islice(iterator, size)), [])


def write_with_metrics(
    df: DataFrame, path: str, *metrics: Column, **options: Any
) -> dict[str, Any]:
    """Write `df` and return its row count (as `rows`) and any `metrics`, without a second pass.

    Metrics are observed in the write tasks, where Spark counts a retried task only once. `options`
    are passed to `DataFrameWriter.save`, with Parquet as the default format.
    """
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"), *metrics)
    observed_df.write.format("parquet").save(path, **options)
    return observation.get


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every row of `df` by writing it to the noop sink."""
    df.write.format("noop").mode("append").save()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
