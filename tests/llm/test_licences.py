"""Licence notices, identifier tags and expressions."""

import itertools
import re

import pytest

from chronotrack.llm import licences
from chronotrack.llm.licences import CLOSED, COPYLEFT, NOTICE, WEAK_COPYLEFT

PHRASES = {"under the mit license": "mit", "cc by nc": "cc-by-nc", "by nc by": "chain", "nc": "short"}


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows], "doc_id long, text string, labels string, n_words string, notices int")


@pytest.mark.parametrize("text, labels, restriction", [
    ("mit", {"mit"}, NOTICE),
    ("gpl-2.0-only or mit", {"gpl", "mit"}, NOTICE),
    ("gpl-2.0+ and mit", {"gpl", "mit"}, COPYLEFT),
    ("mit or gpl-2.0 and own-terms", {"gpl", "mit", "own-terms"}, NOTICE),
    ("(mit or gpl-2.0) and own-terms", {"gpl", "mit", "own-terms"}, CLOSED),
    ("gpl-2.0-only with classpath-exception-2.0", {"gpl"}, WEAK_COPYLEFT),
    ("mit with anything", {"mit"}, NOTICE),
    ("cc-by-nc-4.0", {"cc-by-nc"}, CLOSED),
    ("mitre", {"mitre"}, CLOSED),
    ("(" * 5000 + "mit" + ")" * 5000, {"mit"}, NOTICE),
])
def test_expressions(text, labels, restriction):
    assert licences.evaluate(text) == (labels, pytest.approx(restriction))


@pytest.mark.parametrize("text", ["", "mit or", "or mit", "mit mit", "(mit", "mit)", "()", "mit (gpl)", "and"])
def test_malformed_expressions(text):
    assert licences.evaluate(text) is None


def test_any_nesting_equals_python():
    """Against Python's own operators, which bind alike, with the least and greatest restriction."""
    class Level(float):
        __or__ = lambda a, b: Level(min(a, b))
        __and__ = lambda a, b: Level(max(a, b))
    level = {"mit": NOTICE, "gpl": COPYLEFT, "mpl": WEAK_COPYLEFT}
    for a, b, c in itertools.product(("or", "and"), repeat=3):
        for shape in ("mit {} gpl {} mpl {} gpl", "(mit {} gpl) {} (mpl {} gpl)", "mit {} (gpl {} (mpl {} mit))"):
            text = shape.format(a, b, c)
            python = re.sub("mit|gpl|mpl", lambda m: f"Level({level[m[0]]})", text).replace("or", "|").replace("and", "&")
            assert licences.evaluate(text).restriction == eval(python, {"Level": Level})


def test_notices_equal_plain_search(spark):
    texts = [(1, None), (2, ""), (3, "Released under the MIT License."), (4, "cc by nc by nc, CC-BY-NC"), (5, "word " * 200_000 + "CC BY-NC 4.0"),
             (6, "under the mit licenses"), (7, "ünder the MIT license under the mit license"), (8, "nc " * 5000),
             (3, "Released under the MIT License."), (None, "nc"), (9, "---")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = []
    for i, t in texts:
        words = split(t)
        expected.append((i, len(words), sorted(
            (k, label) for phrase, label in PHRASES.items() for k in range(len(words))
            if words[k:k + len(phrase.split())] == phrase.split())))
    got = licences.scan_licences(table(spark, texts), PHRASES).collect()
    assert sorted(((r.doc_id, r.n_words, sorted((n.word, n.label) for n in r.notices if n.given)) for r in got), key=repr) == \
        sorted(expected, key=repr)
    assert licences.scan_licences(table(spark, []), PHRASES).count() == 0


def test_tags_and_known_notices(spark):
    texts = [(1, "# SPDX-License-Identifier: (GPL-2.0-only OR MIT) AND BSD-3-Clause\nmore"), (2, "SPDX-License-Identifier: OR\n"),
             (3, "License-Expression: Apache-2.0"), (4, "GNU General Public License, version 3. All rights reserved.")]
    got = {r.doc_id: (r.labels, r.restriction) for r in licences.scan_licences(table(spark, texts)).collect()}
    assert got == {1: (["bsd", "gpl", "mit"], NOTICE), 2: ([], 0.0), 3: (["apache-2"], NOTICE), 4: (["all-rights-reserved", "gpl"], CLOSED)}
