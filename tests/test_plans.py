"""Physical plans: filters and column pruning reach the scans, no Python
runs per row, and no window gathers all rows into one task."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.plans import star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_pushes_filters_and_prunes_columns(spark, sf_small):
    f = star.fact_rows(jobs.read_table(spark, sf_small, "app_events"), jobs.read_table(spark, sf_small, "song_records"))
    plan = _plan(f)
    assert "EqualTo(page,NextSong)" in plan
    assert "GreaterThanOrEqual(duration,1.0)" in plan
    assert "registration" not in plan and "artist_latitude" not in plan


@pytest.mark.parametrize("name", [
    "fact_songplays", "dim_time", "load_staging_events", "load_staging_songs", "top_songs", "daily_top_songs",
    "session_summary", "song_transitions", "users_level_history", "event_null_profile", "churn_features",
    "plays_since_level_change", "royalty_shares", "likely_songs_for_unmatched", "heavy_hitter_songs",
])
def test_no_python_rows_or_single_task_windows(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    df.collect()
    plan = _plan(df)
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    # A window over everything would stand right above such an exchange and its sort.
    lines = [x for x in plan.split("\n") if "AQEShuffleRead" not in x and "QueryStage" not in x]
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            above = "".join(x for x in lines[max(0, i - 2) : i])
            assert "Window" not in above or "_part" in above or "_pid" in above  # a row for each partition


def _rows_shuffled(plan) -> int:
    """Rows written by the shuffles of an executed plan."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _rows_shuffled(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _rows_shuffled(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(_rows_shuffled(plan.children().apply(i)) for i in range(plan.children().size()))


def test_duplicate_report_keeps_no_table_of_full_rows(spark, sf_small):
    plan = _plan(jobs.duplicate_event_report(spark, sf_small))
    assert "userAgent" in plan and "Expand" not in plan
    assert not [x for x in plan.split("\n") if "Aggregate" in x and "userAgent" in x]
