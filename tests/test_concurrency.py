"""Test concurrent execution of pipeline stages."""

from threading import Barrier

import pytest

from tracklace.concurrency import map_concurrently, run_concurrently


def test_stages_run_concurrently_preserve_result_order_and_inherit_job_description(
    spark,
):
    start_barrier = Barrier(2, timeout=30)

    def run_stage(name):
        start_barrier.wait()
        return name, spark.sparkContext.getLocalProperty("spark.job.description")

    spark.sparkContext.setJobDescription("nightly run")
    try:
        assert map_concurrently(spark, run_stage, "ab") == [
            ("a", "nightly run"),
            ("b", "nightly run"),
        ]
    finally:
        spark.sparkContext.setJobDescription(None)


def test_failed_stage_does_not_cancel_other_stages(spark, workspace):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: workspace.save("numbers", spark.range(3))
        )
    assert workspace.read("numbers").count() == 3
