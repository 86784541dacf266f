"""Tests for the shared checkpoint directory, session limits and TableSpec validation."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from cardiflow import TableSpec
from cardiflow.operators.joins import lookup_join
from cardiflow.session import (
    BROADCAST_ROW_LIMIT,
    CHECKPOINT_DIR,
    run_concurrently,
    configured,
    materialize_and_count,
    get_shared_dir,
)


def fake_cluster_session(settings):
    """Return a stub cluster session and a list that records the checkpoint directories set on it."""
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=spark_context), checkpoint_dirs


def test_cluster_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = fake_cluster_session({CHECKPOINT_DIR: "hdfs:///shared"})
    assert get_shared_dir(session) == "hdfs:///shared"
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_dir(fake_cluster_session({})[0])


def test_materialize_returns_row_count_and_checkpoints_to_shared_dir(spark):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    existing_checkpoints = set(shared_dir.rglob("rdd-*"))
    df, n_rows = materialize_and_count(spark.range(11))
    assert len(df.collect()) == n_rows == 11
    assert set(shared_dir.rglob("rdd-*")) - existing_checkpoints


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (9, False)])
def test_lookup_is_broadcast_only_within_row_limit(spark, capsys, limit, is_broadcast):
    settings = {
        BROADCAST_ROW_LIMIT.setting: str(limit),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings):
        joined_df = lookup_join(spark.range(100), spark.range(10), ["id"])
        joined_df.explain()
        assert joined_df.count() == 10
    assert ("BroadcastHashJoin" in capsys.readouterr().out) is is_broadcast
    assert BROADCAST_ROW_LIMIT.of(spark) == BROADCAST_ROW_LIMIT.default


def test_skew_join_is_used_when_lookup_is_too_large_to_broadcast(spark, capsys):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "id"
    )
    settings = {
        BROADCAST_ROW_LIMIT.setting: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with configured(spark, settings):
        joined_df = lookup_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
        )
        assert len(joined_df.collect()) == 90_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_table_spec_rejects_unknown_and_invalid_column_names():
    with pytest.raises(ValueError, match="pulse"):
        TableSpec(fields=("age", "target"), continuous=("pulse",), categorical=())
    with pytest.raises(ValueError, match="heart rate"):
        TableSpec(fields=("heart rate", "target"), continuous=(), categorical=())
