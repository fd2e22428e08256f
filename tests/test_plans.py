"""Physical plans: no Python in the data path, filters and columns pushed to the scan,
and no ranking window over raw staging rows (a hot key would land in one task)."""

import re

import pytest

from chronotrack.plans import dimension, jobs, landing, responses, staging


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


PY_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow", "PythonUDF")

JOBS = [staging.flatten_staged_tracks, staging.latest_staged_per_track, staging.classify_track_changes,
        staging.open_next_versions, staging.same_time_conflicts, staging.staging_lineage_summary,
        dimension.current_track_snapshot, dimension.track_change_log, dimension.dimension_invariant_violations,
        responses.enrich_run_tracks, responses.run_report, landing.rejected_landing_files,
        landing.loaded_landed_rows, jobs.sequential_batch_merge]


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_no_python_in_the_data_path(spark, sf0001, job, capsys):
    plan = plan_of(job(spark, sf0001), capsys)
    assert not [n for n in PY_NODES if n in plan]


def test_current_rows_are_filtered_and_pruned_at_the_scan(spark, sf0001, capsys):
    plan = plan_of(dimension.current_track_snapshot(spark, sf0001), capsys)
    assert "PushedFilters: [IsNotNull(is_current_flag), EqualTo(is_current_flag,true)]" in plan
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "created_at" not in read_schema and "all_artist_names" not in read_schema


@pytest.mark.parametrize("job", [staging.latest_staged_per_track, staging.classify_track_changes],
                         ids=lambda f: f.__name__)
def test_latest_per_track_is_a_partial_aggregate(spark, sf0001, job, capsys):
    plan = plan_of(job(spark, sf0001), capsys)
    assert "partial_max" in plan
    assert "Window" not in plan


def test_labelling_shuffles_each_side_once(spark, sf0001, capsys):
    plan = plan_of(staging.classify_track_changes(spark, sf0001), capsys)
    exchanges = re.findall(r"^\(\d+\) (?:Exchange|BroadcastExchange)", plan, re.MULTILINE)
    assert len(exchanges) == 2
