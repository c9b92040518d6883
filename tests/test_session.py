"""Test Spark session configuration and concurrent execution of actions."""

import time

import pytest

from lendmart.session import DEFAULT_TUNING, run_together, start_session


def test_default_tuning_applies_only_to_unset_config_keys(spark):
    config_key = "spark.sql.files.openCostInBytes"
    spark.conf.set(config_key, "9m")
    explicit_value = start_session().conf.get(config_key)
    spark.conf.unset(config_key)
    assert (explicit_value, start_session().conf.get(config_key)) == (
        "9m",
        DEFAULT_TUNING[config_key],
    )


def test_run_together_waits_for_all_tasks_before_raising(spark):
    completed = []

    def failing_task():
        raise OSError("made-up outage")

    def slow_task():
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(OSError, match="made-up outage"):
        run_together(spark, failing_task, slow_task)
    assert completed
