"""Generations of the dimension store, staging resets, landing files and surrogate keys.

The track documents and landed lines here are made up for the tests.
"""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from chronotrack.operators.keys import assign_keys
from chronotrack.spec import STAGING_SCHEMA

T = [dt.datetime(2024, 1, d, 7) for d in (1, 2, 3)]


def docs(spark, day, pops):
    rows = [(json.dumps({"id": k, "name": k, "popularity": p}), f"f{day}", T[day]) for k, p in pops.items()]
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def state(dim):
    return sorted((r.track_id, r.version_number, r.popularity, r.is_current_flag) for r in dim.collect())


def test_surrogate_keys_are_gap_free_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("a"), F.col("id").alias("b"))
    keyed = assign_keys(df, ["a", "b"], 1000, sk="sk", partitions=7).toPandas()
    assert sorted(keyed.sk) == list(range(1001, 6001))
    ordered = keyed.sort_values(["a", "b"])
    assert list(ordered.sk) == list(range(1001, 6001))
