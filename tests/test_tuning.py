"""Tests that scoped Spark config overrides restore the caller's session settings."""

from contextlib import ExitStack

import pytest

from kithgraph.runtime.tuning import prefer_hash_joins

PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


def test_last_overlapping_context_restores_config_even_on_error(spark):
    session = spark.newSession()
    first_context = ExitStack()
    session.conf.set(PARTITION_SIZE_KEY, "100m")
    first_context.enter_context(prefer_hash_joins(session))
    with pytest.raises(KeyError), prefer_hash_joins(session):
        first_context.close()
        assert (
            session.conf.get(PARTITION_SIZE_KEY)
            == session.conf.get(HASH_JOIN_THRESHOLD_KEY)
            == "8m"
        )
        raise KeyError
    assert (
        session.conf.get(PARTITION_SIZE_KEY),
        session.conf.get(HASH_JOIN_THRESHOLD_KEY, None),
    ) == ("100m", None)
