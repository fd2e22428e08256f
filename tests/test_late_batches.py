"""History retold in run order, on small made-up track documents."""

import datetime as dt
import json
import random

import pytest

from chronotrack.operators.late_batches import retell_history
from chronotrack.operators.rewrite_cost import rewrite_cost
from chronotrack.operators.scd2 import empty_dimension
from chronotrack.spec import DIM_COLUMNS, STAGING_SCHEMA

RUN = dt.datetime(2024, 2, 1)


def staged(spark, rows):
    """Rows of (run day, load day, track, popularity)."""
    return spark.createDataFrame(
        [(json.dumps({"id": k, "name": k, "popularity": p}), f"raw/tracks/tracks_202401{run:02d}_070000.jsonl",
          dt.datetime(2024, 1, load, 8)) for run, load, k, p in rows], STAGING_SCHEMA)


def story(dim):
    return sorted((r.track_id, r.version_number, r.popularity, r.effective_start_timestamp.day,
                   r.effective_end_timestamp and r.effective_end_timestamp.day, r.is_current_flag) for r in dim.collect())


def test_a_late_file_goes_to_its_run_and_keeps_known_keys(spark):
    first = retell_history(empty_dimension(spark), staged(spark, [(1, 1, "a", 1), (5, 5, "a", 3), (1, 1, "b", 9)]), RUN).checkpoint()
    keys = {(r.track_id, r.popularity): r.track_sk for r in first.collect()}
    late = retell_history(first, staged(spark, [(3, 9, "a", 2)]), RUN).checkpoint()
    assert story(late) == [("a", 1, 1, 1, 3, False), ("a", 2, 2, 3, 5, False), ("a", 3, 3, 5, None, True), ("b", 1, 9, 1, None, True)]
    assert {(r.track_id, r.popularity): r.track_sk for r in late.collect()} == {**keys, ("a", 2): 4}


def test_load_order_does_not_matter_and_a_second_run_changes_nothing(spark):
    rng = random.Random(4)
    runs = [(day, k, rng.randint(1, 2)) for day in range(1, 12) for k in "abc"]
    told = []
    for _ in range(2):
        loads = rng.sample(range(1, 29), 11)
        files = staged(spark, [(day, loads[day - 1], k, p) for day, k, p in runs])
        dim = retell_history(empty_dimension(spark), files, RUN).checkpoint()
        told.append(sorted(map(tuple, dim.select(*DIM_COLUMNS).collect()), key=repr))
        again = retell_history(dim, files, RUN + dt.timedelta(days=1))
        assert sorted(map(tuple, again.select(*DIM_COLUMNS).collect()), key=repr) == told[-1]
    assert told[0] == told[1]


def test_empty_staging_keeps_the_dimension(spark):
    dim = retell_history(empty_dimension(spark), staged(spark, [(1, 1, "a", 1)]), RUN).checkpoint()
    assert retell_history(dim, staged(spark, [(1, 1, "a", 1)]).limit(0), RUN).collect() == dim.collect()


@pytest.mark.parametrize("buckets", [1, 1 << 30])
def test_rewrite_cost_of_the_fewest_and_the_most_buckets(spark, buckets):
    dim = retell_history(empty_dimension(spark), staged(spark, [(1, 1, k, 1) for k in "abcd"]), RUN).checkpoint()
    files = staged(spark, [(2, 2, "a", 2), (2, 2, "e", 1), (3, 3, "a", 2), (4, 4, "a", 3)])
    cost = [tuple(r)[2:] for r in rewrite_cost(dim, files, [buckets]).orderBy("loaded_at").collect()]
    # One bucket holds all tracks; with very many, each track has its own.
    assert cost == ([(1, 5, 2, 1), (0, 0, 0, 0), (1, 5, 1, 1)] if buckets == 1 else
                    [(2, 2, 2, 1), (0, 0, 0, 0), (1, 1, 1, 1)])
