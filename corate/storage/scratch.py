"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized result is computed only once however often it is read, and survives executor
loss. It also gives Spark accurate size statistics, so it is broadcast only if it really is
small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from corate.storage import files

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a local temporary directory that lasts for the lifetime of the process."""
    return tempfile.TemporaryDirectory(prefix="corate-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = _get_local_temp_dir().name
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in scratch space."""
    return files.unique_child_path(
        _current_scope.get() or get_checkpoint_dir(spark), label
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data written inside the block on exit.

    Use it around a job that writes its results elsewhere. DataFrames built inside the block must
    not be used after it exits.
    """
    with files.TemporaryFolder(spark, get_checkpoint_dir(spark), "scope") as scope_dir:
        token = _current_scope.set(scope_dir)
        try:
            yield
        finally:
            _current_scope.reset(token)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet, by default in scratch space, and read it back."""
    spark = df.sparkSession
    path = path or scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return aggregate metrics observed in the same pass."""
    observation = Observation()
    metric_columns = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(df.observe(observation, *metric_columns)), observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count."""
    materialized_df, metrics = materialize_with_metrics(df, rows_written=count("*"))
    return materialized_df, metrics["rows_written"]


def materialize_bucketed(
    df: DataFrame,
    keys: Sequence[str],
    num_buckets: int,
    path: str | None = None,
    is_arranged: bool = False,
) -> DataFrame:
    """Like ``materialize``, but bucket by ``keys`` so that joins on them avoid a shuffle.

    Spark only gets bucketing metadata from the catalog, so the files are registered as a uniquely
    named external table, which is dropped as soon as the DataFrame is resolved.

    Args:
        is_arranged: Skip the shuffle because each bucket's rows are already in one partition.
    """
    spark = df.sparkSession
    table_name = f"corate_scratch_{uuid.uuid4().hex}"
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    path = files.qualify_path(spark, path or scratch_path(spark, "buckets"))
    partitioned_df = df if is_arranged else df.repartition(num_buckets, *keys)
    writer = partitioned_df.write.bucketBy(num_buckets, *keys).sortBy(*keys)
    try:
        writer.saveAsTable(table_name, "parquet", path=path)
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch data."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        return materialize(build_df(), path)


def make_state_checkpointer(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """Return a function that checkpoints a loop's state, then deletes the previous checkpoint."""
    parent = scratch_path(spark, "states")
    checkpoint_dirs = []

    def checkpoint(state: DataFrame) -> DataFrame:
        checkpoint_dirs.append(files.TemporaryFolder(spark, parent, "state"))
        materialized_df = materialize(state, checkpoint_dirs[-1].path)
        if len(checkpoint_dirs) > 1:
            checkpoint_dirs.pop(0).remove()
        return materialized_df

    return checkpoint


def repeat(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    num_iterations: int,
    store_every: int = 7,
) -> DataFrame:
    """Apply ``step`` a fixed number of times, checkpointing every ``store_every`` iterations."""
    checkpoint = make_state_checkpointer(state.sparkSession)
    for iteration in range(num_iterations):
        state = step(
            checkpoint(state) if iteration and iteration % store_every == 0 else state
        )
    return state


def iterate_until_converged(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_final: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``is_final`` returns true, with no iteration limit.

    Each state is checkpointed and the previous checkpoint is then deleted, so storage use does
    not grow with the number of iterations.
    """
    checkpoint = make_state_checkpointer(state.sparkSession)
    while not is_final(state := checkpoint(state)):
        state = step(state)
    return state
