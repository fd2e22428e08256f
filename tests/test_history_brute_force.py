"""Jobs over version histories compared with plain Python over the whole tables."""

import datetime as dt
import itertools
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronotrack.operators import artist_network, relinking, returning, version_patterns
from chronotrack.plans import dimension, staging
from chronotrack.plans.tables import Tables
from chronotrack.spec import DIM_SCHEMA


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.exists(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour)


def dimension_of(spark, rows):
    """Versions given as dicts; other columns are null."""
    names = DIM_SCHEMA.fieldNames()
    full = [{"is_current_flag": r.get("effective_end_timestamp") is None, "row_hash": "h", "track_sk": i, **r} for i, r in enumerate(rows, 1)]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], DIM_SCHEMA)


def chosen(versions, instant):
    valid = [v for v in versions if v.effective_start_timestamp <= instant
             and (v.effective_end_timestamp is None or instant < v.effective_end_timestamp)]
    return max(valid, key=lambda v: (v.version_number, v.track_sk), default=None)


def by_track(dim):
    found = defaultdict(list)
    for row in dim.collect():
        found[row.track_id].append(row)
    return found


def test_record_at_load(spark, tables_dir):
    t = Tables(spark, tables_dir)
    versions = by_track(t.track_dim)
    flat = staging.flatten_staged_tracks(spark, tables_dir).select("track_id", "source_file", "loaded_at", "row_hash").collect()
    expected = Counter()
    for r in flat:
        v = chosen(versions[r.track_id], r.loaded_at)
        expected[(*r, v and v.track_sk, v and v.version_number, v and v.row_hash, v and v.effective_start_timestamp,
                  None if v is None else v.row_hash != r.row_hash)] += 1
    assert Counter(map(tuple, staging.record_at_load(spark, tables_dir).collect())) == expected


def plain(name):
    name = re.sub(r"\s+", " ", name.lower()).strip()
    return name[:min(name.find(x) if x in name else len(name) for x in (" - ", " ("))]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def relinked(notices, dim):
    current = {}
    for r in dim:
        if r.is_current_flag and (r.track_id not in current or (r.version_number, r.track_sk) > (
                current[r.track_id].version_number, current[r.track_id].track_sk)):
            current[r.track_id] = r
    removed, added = ({n.track_id for n in notices if n.change == c} for c in ("removed", "added"))
    lost, known = [r for i, r in current.items() if i in removed - added], {r.track_id for r in dim}
    found = defaultdict(list)
    for n in notices:
        if n.change == "added" and n.track_id not in known:
            found[n.primary_artist_id].append(n)
    matches = []
    for r in lost:
        for n in found[r.primary_artist_id]:
            if None in (r.primary_artist_id, r.track_name, n.track_name, r.duration_ms, n.duration_ms) or abs(r.duration_ms - n.duration_ms) > 2000:
                continue
            a, b = plain(r.track_name), plain(n.track_name)
            if 5 * edits(a, b) <= max(len(a), len(b)):
                matches.append((edits(a, b), abs(r.duration_ms - n.duration_ms), r.track_id, n.track_id))
    used, kept = set(), set()
    for e, d, i, j in sorted(matches):
        if (0, i) not in used and (1, j) not in used:
            used |= {(0, i), (1, j)}
            kept.add((i, j, e, d))
    return kept


def test_relinked_tracks(spark, tables_dir):
    t = Tables(spark, tables_dir)
    expected = relinked(t.catalog_notices.collect(), t.track_dim.collect())
    got = [tuple(r) for r in dimension.relinked_tracks(spark, tables_dir).collect()]
    assert expected and set(got) == expected and len(got) == len(expected)


def test_matches_that_depend_on_each_other(spark):
    # Each match is better than the next one, with which it shares an id.
    chain = [(i, 0, f"l{(i + 1) // 2}", f"r{i // 2}") for i in range(9)]
    rows = spark.createDataFrame(chain, "name_edits int, duration_diff_ms int, track_id string, new_track_id string")
    got = relinking.one_to_one(rows.union(rows), relinking.MATCH_ORDER, "track_id", "new_track_id").collect()
    assert sorted(r.name_edits for r in got) == [0, 2, 4, 6, 8]


def test_version_survival(spark, tables_dir):
    rows = Tables(spark, tables_dir).track_dim.collect()
    now = max(x for r in rows for x in (r.effective_start_timestamp, r.effective_end_timestamp) if x)
    ended, still_open = Counter(), Counter()
    for r in rows:
        if r.effective_end_timestamp is None:
            still_open[(now - r.effective_start_timestamp).days] += 1
        elif r.effective_end_timestamp > r.effective_start_timestamp:
            ended[(r.effective_end_timestamp - r.effective_start_timestamp).days] += 1
    left, survival, expected = ended.total() + still_open.total(), 1.0, []
    for age in sorted(ended | still_open):
        survival *= 1 - ended[age] / left
        expected.append((age, left, ended[age], still_open[age], pytest.approx(survival)))
        left -= ended[age] + still_open[age]
    assert sorted(map(tuple, dimension.version_survival(spark, tables_dir).collect())) == expected


def flaps(rows):
    """Of one track's rows in order: index of the first row, number of states, and whether the last one is the newest."""
    states = [i for i, r in enumerate(rows) if not i or r.row_hash != rows[i - 1].row_hash]
    hashes, found, first = [rows[i].row_hash for i in states], [], 0
    while first + 2 < len(states):
        last = first + 1
        while last + 1 < len(states) and hashes[last + 1] == hashes[last - 1]:
            last += 1
        if last - first >= 2:
            found.append((states[first], last - first + 1, states[last], last == len(states) - 1))
        first = last if last - first >= 2 else first + 1
    return found


def expected_flaps(dim):
    for rows in by_track(dim).values():
        rows.sort(key=lambda r: (r.effective_start_timestamp, r.version_number, r.track_sk))
        for first, n, last, ongoing in flaps(rows):
            second = next(r.row_hash for r in rows[first:] if r.row_hash != rows[first].row_hash)
            yield (rows[first].track_sk, rows[first].track_id, n, rows[first].row_hash, second,
                   rows[first].effective_start_timestamp, rows[last].effective_start_timestamp, ongoing)


def test_flapping_tracks(spark, tables_dir):
    got = map(tuple, dimension.flapping_tracks(spark, tables_dir).collect())
    assert sorted(got) == sorted(expected_flaps(Tables(spark, tables_dir).track_dim))


def test_planted_flaps(spark):
    dim = dimension_of(spark, [dict(track_id=t, row_hash=h, version_number=i, effective_start_timestamp=at(i), effective_end_timestamp=at(i + 1))
                               for t in ("ABA", "ABAB", "ABACA", "ABC", "AABBA", "AAA", "ABABCBC", "A") for i, h in enumerate(t)])
    got = Counter((r.track_id, r.states) for r in version_patterns.flapping_tracks(dim).collect())
    assert got == {("ABA", 3): 1, ("ABAB", 4): 1, ("ABACA", 3): 2, ("AABBA", 3): 1, ("ABABCBC", 4): 2}
    assert Counter(map(tuple, version_patterns.flapping_tracks(dim).collect())) == Counter(expected_flaps(dim))


def test_returning_tracks(spark, tables_dir):
    days = defaultdict(set)
    for r in staging.flatten_staged_tracks(spark, tables_dir).select("track_id", F.to_date("loaded_at")).distinct().collect():
        days[r[1]].add(r[0])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in staging.returning_tracks(spark, tables_dir).collect()}
    assert got == {(a, b): (len(days[a] & days[b]), len(days[a] - days[b]), len(days[b] - days[a]))
                   for a, b in itertools.combinations(sorted(days), 2)}


def test_day_summaries_are_added_one_by_one(spark, workdir):
    rows = lambda day, ids: spark.createDataFrame([('{"id": "%d"}' % i, "f", at(day, 5)) for i in ids], "raw string, source_file string, loaded_at timestamp_ntz")
    folder, big = f"{workdir}/days", 60_000
    returning.add_days(rows(0, range(big)), folder)
    # Rows of a day that is stored already are passed over.
    stored = returning.add_days(rows(0, range(5)).union(rows(1, range(big // 2, 2 * big))), folder)
    row = returning.returning_tracks(stored).first()
    for found, exact in zip(row[2:], (big // 2, big // 2, big)):
        assert abs(found - exact) <= 0.05 * 2 * big
    before = returning.returning_tracks(stored).collect()
    after = returning.returning_tracks(returning.add_days(rows(2, [1]), folder)).collect()
    assert len(after) == 3 and set(before) <= set(after)


def test_artist_influence(spark, tables_dir):
    credits = [sorted({a for a in r.all_artist_ids or [] if a}) for r in dimension.reports.current_snapshot(Tables(spark, tables_dir).track_dim).collect()]
    weight, shared = Counter(), Counter(a for c in credits if len(c) > 1 for a in c)
    for c in credits:
        weight.update(itertools.permutations(c, 2))
    names = sorted(shared)
    place, n = {a: i for i, a in enumerate(names)}, len(names)
    links = np.zeros((n, n))
    for (a, b), w in weight.items():
        links[place[a], place[b]] = w
    exact = np.linalg.solve(np.eye(n) - 0.85 * links / links.sum(axis=0), np.full(n, 0.15 / n))
    got = {r.artist_id: r for r in dimension.artist_influence(spark, tables_dir).collect()}
    assert sorted(got) == names
    for a in names:
        assert (got[a].partners, got[a].shared_tracks) == (int((links[place[a]] > 0).sum()), shared[a])
        assert got[a].influence == pytest.approx(exact[place[a]], rel=1e-3)
    assert sum(r.influence for r in got.values()) == pytest.approx(1)


def test_no_artists_credited_together(spark):
    dim = dimension_of(spark, [dict(track_id="a", all_artist_ids=["x", "x"], version_number=1, effective_start_timestamp=at(0))])
    assert artist_network.artist_influence(dim).count() == 0
