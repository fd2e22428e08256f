"""Whole jobs on stores: merge reports, staging reset and restarts of the daily run."""

from pyspark.sql import functions as F

from chronotrack.plans import jobs, staging
from chronotrack.plans.tables import Tables
from tests.helpers import spark_rows


def test_daily_run_restart_skips_finished_runs(spark, sf0001, workdir):
    t = Tables(spark, sf0001)
    store = jobs.run_catalog(spark, t, workdir)
    generations = store.committed()
    cols = [c for c in store.read().columns if c not in ("created_at", "updated_at")]
    before = spark_rows(store.read(), cols)
    again = jobs.run_catalog(spark, t, workdir)
    assert again.committed() == generations
    assert spark_rows(again.read(), cols) == before
    assert again.read().where(F.col("track_id").isNull()).count() == 0


def test_table_setup_declares_both_tables(spark, sf0001):
    rows = jobs.dimension_table_setup(spark, sf0001).collect()
    declared = {(r.table_name, r.column_name): r.declared_type for r in rows}
    assert declared[("tracks_staging", "loaded_at")] == "timestamp_ntz"
    assert declared[("track_dim", "all_artist_ids")] == "array<string>"
    assert len([r for r in rows if r.table_name == "track_dim"]) == 22
    assert all(r.declared_type == r.given_type for r in rows)
    again = jobs.dimension_table_setup(spark, sf0001).count()
    assert again == len(rows)
