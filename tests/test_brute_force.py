"""Whole-table checks against plain-Python versions of the same rules."""

import json
import os

import pandas as pd
import pytest

from chronotrack.plans import landing, responses


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def one_object(text) -> bool:
    """True when the text is exactly one JSON object with no key repeated at any level."""
    try:
        value = json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return False
    return isinstance(value, dict)


def table(tables_dir, name):
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_rejected_files_match_python(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    if not os.path.exists(os.path.join(tables_dir, "landed_lines.parquet")):
        pytest.skip(f"no {scale} tables")
    lines = table(tables_dir, "landed_lines")
    blank = lines.line.fillna("").str.strip() == ""
    lines["bad"] = ~blank & ~lines.line.map(one_object)
    grouped = lines.groupby("file_path")
    want = sorted((f, int(g.bad.sum()), int(g.line_no[g.bad].min()), len(g))
                  for f, g in grouped if g.bad.any())
    got = sorted(tuple(r) for r in landing.rejected_landing_files(spark, tables_dir).collect())
    assert got == want
    accepted = set(lines.file_path) - {w[0] for w in want}
    loaded = landing.loaded_landed_rows(spark, tables_dir)
    assert loaded.count() == int((~blank & lines.file_path.isin(accepted)).sum())


def test_invalid_bodies_match_python(spark, sf001):
    want = []
    for name, capture in [("release_pages", "page_id"), ("album_details", "capture_id"),
                          ("album_track_pages", "capture_id")]:
        df = table(sf001, name)
        for _, r in df[~df.body.map(one_object)].iterrows():
            want.append((name, int(r[capture]), int(r.page_id), None if name == "release_pages" else r.album_id,
                         len(r.body)))
    got = [tuple(r) for r in responses.invalid_response_bodies(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
