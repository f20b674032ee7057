"""Test that `bounded_tasks` restores the session configuration on exit."""

import pytest

from hornwork.plans.tasks import bounded_tasks

CONFIG_KEYS = [
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.files.maxPartitionBytes",
]


def settings(session):
    return [session.conf.get(key, None) for key in CONFIG_KEYS]


def test_settings_are_only_tightened_and_are_restored_after_failure(spark):
    session = spark.newSession()
    session.conf.set(CONFIG_KEYS[1], "2m")
    session.conf.set(CONFIG_KEYS[2], "1GB")
    with pytest.raises(RuntimeError, match="on purpose"), bounded_tasks(
        session, 50_000_000
    ):
        assert settings(session) == ["51", "2m", "8000000"]
        raise RuntimeError("stopped on purpose")
    assert settings(session) == [None, "2m", "1GB"]


def test_overlapping_contexts_keep_limits_until_last_exit(spark):
    session = spark.newSession()
    first_context = bounded_tasks(session, 50_000_000)
    first_context.__enter__()
    with bounded_tasks(session, 10_000_000):
        first_context.__exit__(None, None, None)
        assert settings(session) == ["51", "16000000", "8000000"]
    assert settings(session) == [None] * 3
