"""Batches of several kinds merged at once, against one merge after another in plain Python."""

import datetime as dt
import json
import random

from chronotrack.operators.catch_up import  waiting_batches
from chronotrack.operators.scd2 import empty_dimension, replay_batches
from chronotrack.spec import STAGING_SCHEMA


def document(track, popularity):
    return json.dumps({"id": track, "name": track, "popularity": popularity})


def one_by_one(state: dict, batches: list) -> tuple[list, dict]:
    """Versions (track, popularity, day) in the order in which they open, and the last state of each track."""
    opened = []
    for (day, _, _), tracks in sorted(batches, key=lambda b: b[0]):
        for track, popularity in sorted(tracks.items()):
            known = state.get(track)
            if known is None or known[0] != popularity and day > known[1]:
                state[track] = popularity, day
                opened.append((track, popularity, day))
    return opened, state


def test_batches_of_one_time_meet_without_another_shuffle(spark, capsys):
    # Made-up documents.
    rows = spark.createDataFrame([(document("t1", 1), "", dt.datetime(2024, 1, 5))], STAGING_SCHEMA)
    waiting = waiting_batches(rows, rows, rows.selectExpr("raw", "loaded_at as batch_ts", "source_file as page_id"))

    def shuffles(df):
        df.explain()
        return capsys.readouterr().out.count("Exchange hashpartitioning")
    assert shuffles(waiting.groupBy("track_id", "loaded_at").count()) == shuffles(waiting) > 0
