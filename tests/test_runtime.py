"""Tests for Spark session defaults shared by concurrent jobs."""

from contextlib import ExitStack

from matchcast.runtime import default_settings


def test_default_setting_persists_until_last_overlapping_context_exits(spark):
    config_key = "spark.matchcast.example"
    first_context = ExitStack()
    first_context.enter_context(default_settings(spark, {config_key: "7"}))
    with default_settings(spark, {config_key: "7"}):
        first_context.close()
        assert spark.conf.get(config_key, None) == "7"
    assert spark.conf.get(config_key, None) is None
