"""Random small histories: one-pass history equals day-by-day merges, and the
input's partitioning does not change the result. The documents are made up."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chronotrack.operators import scd2
from chronotrack.spec import STAGING_SCHEMA

DAYS = [dt.datetime(2024, 1, d, 7) for d in range(1, 5)]

loads = st.lists(
    st.tuples(st.integers(0, 3), st.sampled_from(["a", "b", "c", "d"]), st.sampled_from([1, 2, 3]),
              st.sampled_from(["x", "y"])),
    min_size=1, max_size=14)


def staged(spark, rows, parts=1):
    data = [(json.dumps({"id": k, "name": "n", "popularity": p, "album": {"id": "al", "name": alb}}),
             f"f{d}", DAYS[d]) for d, k, p, alb in rows]
    return spark.createDataFrame(data, STAGING_SCHEMA).repartition(parts)


def summary(dim):
    return sorted((r.track_sk, r.track_id, r.version_number, r.popularity, r.effective_start_timestamp,
                   r.effective_end_timestamp, r.is_current_flag) for r in dim.collect())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=loads)
def test_one_pass_equals_day_by_day(spark, rows):
    one_pass = summary(scd2.backfill_history(staged(spark, rows, parts=3)).dimension)
    dim = scd2.empty_dimension(spark)
    for day in sorted({d for d, *_ in rows}):
        batch = [r for r in rows if r[0] == day]
        dim = scd2.merge_staging(dim, staged(spark, batch)).dimension.checkpoint()
    assert summary(dim) == one_pass
