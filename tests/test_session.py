"""Test Spark session configuration and scratch directory selection."""

from unittest.mock import Mock

import pytest

from ordermason.session import PREFERRED_SETTINGS, configure, scratch_folder


def test_configure_forces_utc_and_preserves_cluster_overrides(spark):
    overrides = {
        "spark.sql.parquet.outputTimestampType": "INT96",
        "spark.sql.shuffle.partitions": "5",
    }
    session = spark.newSession()
    for key, value in {**overrides, "spark.sql.session.timeZone": "Asia/Tokyo"}.items():
        session.conf.set(key, value)
    configure(session)

    expected = {**PREFERRED_SETTINGS, **overrides, "spark.sql.session.timeZone": "UTC"}
    assert {key: session.conf.get(key) for key in expected} == expected


def test_local_session_uses_one_shuffle_partition_per_core(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    partitions = configure(session).conf.get("spark.sql.shuffle.partitions")
    assert int(partitions) == spark.sparkContext.defaultParallelism


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    cluster_session = Mock(conf={"spark.checkpoint.dir": "hdfs:///shared/"})
    cluster_session.sparkContext = Mock(master="yarn", getCheckpointDir=lambda: None)
    assert scratch_folder(cluster_session).startswith("hdfs:///shared/ordermason-")

    cluster_session.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session)
