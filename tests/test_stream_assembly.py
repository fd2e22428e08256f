"""Runs assembled from three streams, and sessions of loads, in any order of arrival and after restarts."""

import datetime as dt
import random

import pytest

from chronotrack.operators import extract
from chronotrack.plans import responses
from chronotrack.plans.tables import Tables
from chronotrack.streaming import assembly, jobs as sj
from tests.helpers import spark_rows


@pytest.mark.parametrize("ahead", ["pages", "tracks"])
def test_any_stream_may_run_ahead(spark, sf001, workdir, ahead):
    t, rng = Tables(spark, sf001), random.Random(3)
    tables = {"pages": (t.release_pages, "batch_ts"), "details": (t.album_details, "fetched_at"), "tracks": (t.album_track_pages, "fetched_at")}
    sinks = assembly.run_sinks(spark, f"{workdir}/out")
    parts = {}
    for name, (table, at) in tables.items():
        # Out of order by up to a day.
        rows = sorted(table.collect(), key=lambda r: r[at] + dt.timedelta(hours=rng.uniform(0, 23)))
        n = 1 if name == ahead else 3
        parts[name] = [rows[i * len(rows) // n:(i + 1) * len(rows) // n] for i in range(n)] + [[]] * (3 - n)
        table.limit(0).write.parquet(f"{workdir}/{name}")

    def take_in():
        arriving = [sj.parquet_stream(spark, f"{workdir}/{name}", table.schema) for name, (table, _) in tables.items()]
        assembly.assemble_runs(*arriving, sinks, f"{workdir}/_checkpoint", compact_after=1)
    for i in range(3):
        for name, (table, _) in tables.items():
            if parts[name][i]:
                spark.createDataFrame(parts[name][i], table.schema).coalesce(1).write.mode("append").parquet(f"{workdir}/{name}")
        take_in()
    take_in()
    everything = t.release_pages, t.album_details, t.album_track_pages
    assert spark_rows(assembly.assembled_tracks(sinks)) == spark_rows(responses.enrich_run_tracks(spark, sf001))
    assert spark_rows(assembly.failed_runs(sinks)) == spark_rows(extract.run_report(*everything).where("status = 'failed'"))
    # Most runs are closed, and what was kept for them is gone.
    closed = assembly.closed_before(sinks)
    assert sinks.assembled.read().count() > 0
    oldest = min(r["at"] for r in sinks.arrived.read().select("at").collect())
    assert oldest.date() >= (closed - dt.timedelta(days=1)).date() > t.release_pages.agg({"batch_ts": "min"}).first()[0].date()


def sessions(rows, gap=dt.timedelta(minutes=30)):
    found = []
    for r in sorted(rows, key=lambda r: r.loaded_at):
        if not found or r.loaded_at - found[-1][-1].loaded_at > gap:
            found.append([])
        found[-1].append(r)
    return sorted((s[0].loaded_at, s[-1].loaded_at, len({r.source_file for r in s}), len(s)) for s in found)
