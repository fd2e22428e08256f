"""Resampling towards a target against plain Python."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from chronotrack.llm import resampling

COLUMNS = "doc_id long, text string, score string, rank int, n_words string, hits int, place int"


def table(spark, rows):
    return spark.createDataFrame([(i, text, "x", 1, "y", 2, 3) for i, text in rows], COLUMNS)


def ngrams(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, longest, least, buckets):
    count = lambda texts: Counter(crc32(g.encode()) % buckets for t in texts for g in ngrams(t, longest)[1])
    s, t = count(text for _, text in docs), count(target)
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)}
    rows = []
    for i, text in docs:
        n, found = ngrams(text, longest)
        weight, score = sum(gain[crc32(g.encode()) % buckets] for g in found), None
        if i is not None:
            h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append([i, n, len(found), weight, score, None])
    able = sorted((r for r in rows if r[0] is not None and r[1] >= least), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows), key=repr)


def test_equal_to_plain_python(spark):
    common = "the quick brown fox jumps over a lazy dog, ÄÖ straße 東京  x 😀 12-13".split(" ")
    docs = [(i, " ".join(common[(i * k) % len(common)] for k in range(i % 9))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, " -- !! "), (103, "Fox " * 40_000 + "end"), (104, "x" * 100_000), (None, "the quick fox runs"),
             (5, docs[5][1]), (105, docs[5][1])]
    target = ["The quick, quick fox!", None, ""]
    for longest, percent in ((1, 50), (3, 25)):
        got = resampling.resample_to_target(table(spark, docs), table(spark, enumerate(target)), percent, longest, 3, 97)
        assert sorted(map(tuple, got.collect()), key=repr) == expected(docs, target, percent, longest, 3, 97)


def test_spans_are_whole_words():
    find = lambda text, n: [m[0] for m in resampling.ngram_pattern(n).finditer(text, overlapped=True)]
    assert find(b"ab c def", 1) == [b"ab", b"c", b"def"]
    assert find(b"ab c def", 2) == [b"ab c", b"c def"]
    assert find(b"ab c def", 4) == find(b"", 1) == []


def test_empty_tables(spark):
    none, one = table(spark, []), table(spark, [(1, "some words here")])
    assert resampling.resample_to_target(none, one).count() == 0
    row = resampling.resample_to_target(one, none, percent=100, min_words=1).first()
    assert (row.doc_id, row.n_features, row["rank"]) == (1, 5, 1)
