from __future__ import annotations

import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from triplake.scratch import (
    CHECKPOINT_SETTING,
    cached,
    cut_lineage,
    new_scratch_path,
    get_checkpoint_dir,
    stored_copy,
)
from triplake.session import run_concurrently, using_settings

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_settings_are_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), using_settings(
        spark, {SHUFFLE_PARTITIONS_KEY: "3", "spark.sql.ansi.enabled": "false"}
    ):
        with using_settings(spark, {SHUFFLE_PARTITIONS_KEY: "3"}):
            pass
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "3"
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    completed = []

    def job(seconds):
        time.sleep(seconds)
        completed.append(seconds)
        return 1 / seconds

    assert run_concurrently(spark, job, [0.1, 0.05]) == [10, 20]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, job, [0, 0.2])
    assert 0.2 in completed


def test_intermediate_results_are_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert new_scratch_path(spark, "x").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in file for file in stored_copy(spark.range(3)).inputFiles()
    )
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed = cut_lineage(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed.count() == 3


def test_small_cached_result_coalesces_shuffle_partitions(spark):
    df = spark.range(1000).groupBy(-F.col("id")).count()
    with using_settings(spark, {SHUFFLE_PARTITIONS_KEY: "500"}), cached(df):
        assert df.select(F.spark_partition_id()).distinct().count() < 10


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
