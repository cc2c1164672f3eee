"""Checkpointing, materialization and caching of intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from triplake.session import using_settings
from triplake.sources.storage import StoragePath, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame], DataFrame]

# When materializing, optimize skewed joins even if it adds a shuffle, and clean up shuffle files after the write.
_STEP_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory set in ``spark.checkpoint.dir`` or on the SparkContext.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="triplake-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that later actions read the checkpoint instead of recomputing."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored_copy(rows: DataFrame, parent: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet. Use instead of ``cut_lineage`` for large results and iterative self-joins.

    A checkpoint retains the optimizer's size estimate, which a self-join squares on every iteration until
    query planning alone takes minutes. A Parquet table reports its actual size.
    """
    spark = rows.sparkSession
    path = f"{parent or get_checkpoint_dir(spark)}/step-{uuid.uuid4().hex}"
    with using_settings(spark, _STEP_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[Store]:
    """Yield a ``stored_copy`` function for a job's intermediate results, and delete its tables on exit."""
    with StoragePath(spark, get_checkpoint_dir(spark)).work_folder() as temp_dir:
        yield partial(stored_copy, parent=temp_dir.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lineage is preserved, so lost partitions can be recomputed."""
    # Otherwise a small batch would keep the session's thousands of shuffle partitions and write many small files.
    with using_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
