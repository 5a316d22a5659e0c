"""Tests for running Spark actions concurrently."""

import inspect
import math
import time
from unittest.mock import Mock

import pytest
from promolift.session import run_concurrently


def test_results_preserve_action_order(spark):
    actions = spark.range(5).count, lambda: "quick", spark.range(2).count
    assert run_concurrently(spark, *actions, at_once=2) == [5, "quick", 2]


def test_failure_cancels_running_and_pending_actions(spark):
    def fail():
        time.sleep(1)
        raise OSError("power cut")

    long_running_action = (
        spark.range(0, 10**15, 1, 1).selectExpr("max(xxhash64(id))").collect
    )
    pending_action = Mock()
    with pytest.raises(OSError, match="power cut"):
        run_concurrently(
            spark,
            long_running_action,
            fail,
            long_running_action,
            pending_action,
            at_once=2,
        )
    pending_action.assert_not_called()
