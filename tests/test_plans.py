"""Physical plan properties of the main jobs."""

from __future__ import annotations

from wavescan.plans import folder


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_runs_without_python(spark, data_dir):
    plan = plan_of(folder.file_summary(spark, str(data_dir / "sf0.001")))
    for node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_path_resolution_is_a_hash_join(spark, data_dir):
    plan = plan_of(folder.path_resolution(spark, str(data_dir / "sf0.001")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_signal_filter_reaches_the_scan(spark, data_dir):
    plan = plan_of(folder.signal_selection(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters: [IsNotNull(wave_id), IsNotNull(channel_id), EqualTo(wave_id,51920), EqualTo(channel_id,2)]" in plan
