"""Find licence notices in texts and judge how much they restrict use.

One Aho-Corasick automaton looks for all notice phrases and for the names of identifier tags
in each text at once. The expression after a tag, such as ``(MIT OR GPL-2.0-only) AND BSD-3-Clause``,
is evaluated by a shunting-yard parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from chronotrack.llm.resampling import PLAIN_BYTES
from chronotrack.session import load_table

# How much a licence restricts use: from free use to no use without permission.
FREE, NOTICE, WEAK_COPYLEFT, COPYLEFT, NETWORK_COPYLEFT, CLOSED = 0.0, 0.2, 0.4, 0.6, 0.8, 1.0


class Licence(NamedTuple):
    restriction: float
    identifiers: tuple[str, ...]  # beginnings of its identifiers in expressions
    phrases: tuple[str, ...]      # plain words of its notices


LICENCES = {
    "public-domain": Licence(FREE, ("cc0", "unlicense", "0bsd"), (
        "released into the public domain", "dedicated to the public domain")),
    "mit": Licence(NOTICE, ("mit",), ("permission is hereby granted free of charge to any person obtaining a copy",)),
    "apache-2": Licence(NOTICE, ("apache-2",), ("licensed under the apache license",)),
    "bsd": Licence(NOTICE, ("bsd",), ("redistribution and use in source and binary forms",)),
    "isc": Licence(NOTICE, ("isc",), ("under the isc license",)),
    "cc-by": Licence(NOTICE, ("cc-by",), ("under cc by 4 0", "creative commons attribution 4 0")),
    "cc-by-sa": Licence(COPYLEFT, ("cc-by-sa",), ("under cc by sa", "creative commons attribution sharealike")),
    "cc-by-nd": Licence(CLOSED, ("cc-by-nd",), ("under cc by nd", "creative commons attribution noderivatives")),
    "cc-by-nc": Licence(CLOSED, ("cc-by-nc",), ("creative commons attribution noncommercial",)),
    "mpl": Licence(WEAK_COPYLEFT, ("mpl",), ("mozilla public license",)),
    "lgpl": Licence(WEAK_COPYLEFT, ("lgpl",), ("gnu lesser general public license",)),
    "gpl": Licence(COPYLEFT, ("gpl",), ("gnu general public license",)),
    "agpl": Licence(NETWORK_COPYLEFT, ("agpl",), ("gnu affero general public license",)),
    "all-rights-reserved": Licence(CLOSED, (), ("all rights reserved",)),
}

# Tags that an expression follows, up to the end of the line.
TAGS = ("spdx-license-identifier", "license-expression")

_EXPRESSION = re.compile(rf"(?:{'|'.join(TAGS)})[ \t]*:[ \t]*([a-z0-9.+\-() \t]+)")
_TOKEN = re.compile(r"[a-z0-9.+\-]+|[()]")
_BINDING = {"or": 1, "and": 2, "with": 3}


class Verdict(NamedTuple):
    labels: frozenset
    restriction: float


def identified(identifier: str) -> Verdict:
    """Label of an identifier: of the licence with the longest matching beginning, else itself."""
    known = [(len(start), label) for label, licence in LICENCES.items() for start in licence.identifiers
             if identifier == start or identifier.startswith((f"{start}-", f"{start}.", f"{start}+"))]
    label = max(known)[1] if known else identifier
    return Verdict(frozenset([label]), LICENCES[label].restriction if known else CLOSED)


def _apply(operator: str, left: Verdict, right: Verdict) -> Verdict:
    if operator == "with":  # an exception loosens copyleft; its name is no licence
        return Verdict(left.labels, min(left.restriction, max(WEAK_COPYLEFT, left.restriction - 0.2)))
    choose = min if operator == "or" else max
    return Verdict(left.labels | right.labels, choose(left.restriction, right.restriction))


def evaluate(expression: str) -> Verdict | None:
    """All licences of a lower-case expression and its restriction: "or" lets the user choose, "and" binds to both.

    "with" binds more tightly than "and", and "and" more tightly than "or". None if the expression is malformed.
    """
    values: list[Verdict] = []
    waiting: list[str] = []

    def reduce(binding: int) -> None:
        while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= binding:
            right = values.pop()
            values.append(_apply(waiting.pop(), values.pop(), right))

    value_next = True
    for token in _TOKEN.findall(expression):
        if value_next != (token == "(" or token not in _BINDING and token != ")"):
            return None
        if token == "(":
            waiting.append(token)
        elif token == ")":
            reduce(0)
            if not waiting:
                return None
            waiting.pop()
        elif token in _BINDING:
            reduce(_BINDING[token])
            waiting.append(token)
            value_next = True
        else:
            values.append(identified(token))
            value_next = False
    if value_next:
        return None
    reduce(0)
    return None if waiting else values[0]


def automaton(phrases: dict[str, str]) -> ahocorasick.Automaton:
    """Finds the given phrases, those of all known licences, and tags; each between spaces."""
    meanings: dict[str, list] = {}
    for label, licence in LICENCES.items():
        for phrase in licence.phrases:
            meanings.setdefault(phrase, []).append((label, False))
    for phrase, label in phrases.items():
        meanings.setdefault(phrase, []).append((label, True))
    for tag in TAGS:
        meanings.setdefault(tag.replace("-", " "), []).append((None, False))
    found = ahocorasick.Automaton()
    for phrase, meaning in meanings.items():
        found.add_word(f" {phrase} ", (phrase.count(" "), meaning))
    found.make_automaton()
    return found


def scan_text(text: bytes, notices: ahocorasick.Automaton) -> tuple[int, list, list, float]:
    """Number of words, notices as (word, label, given), all labels and the greatest restriction."""
    words = text.translate(PLAIN_BYTES).split()
    # One character per byte keeps places and bytes in step.
    plain = f" {b' '.join(words).decode('latin-1')} "
    places, labels, restriction, tagged = [], set(), 0.0, False
    counted, word = 0, -1
    for end, (more_words, meaning) in notices.iter(plain):
        word += plain.count(" ", counted, end)
        counted = end
        for label, given in meaning:
            if label is None:
                tagged = True
                continue
            places.append({"word": word - more_words, "label": label, "given": given})
            labels.add(label)
            restriction = max(restriction, LICENCES[label].restriction if label in LICENCES else CLOSED)
    if tagged:
        for hit in _EXPRESSION.finditer(text.decode("utf-8").lower()):
            verdict = evaluate(hit[1])
            if verdict:
                labels |= verdict.labels
                restriction = max(restriction, verdict.restriction)
    return len(words), places, sorted(labels), restriction


_PLACE = pa.struct([("word", pa.int64()), ("label", pa.string()), ("given", pa.bool_())])


def _scan(phrases: dict[str, str]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = automaton(phrases)
        for batch in batches:
            found = [scan_text(text or b"", notices) for text in batch.column(1).cast(pa.binary()).to_pylist()]
            n_words, places, labels, restriction = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(places, pa.list_(_PLACE)),
                 pa.array(labels, pa.list_(pa.string())), pa.array(restriction, pa.float64())],
                ["doc_id", "n_words", "notices", "labels", "restriction"])
    return scan


def scan_licences(docs: DataFrame, phrases: dict[str, str] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Licence notices and identifier tags of each document.

    ``phrases`` maps further notice phrases, as plain lower-case words, to their labels. Returns one row
    per document, repeated ones included: ``doc_id``, ``n_words``, ``notices`` (``word`` where each starts, its ``label``, and
    ``given`` for those of ``phrases``), ``labels`` (sorted, of notices and tags) and ``restriction``: from
    0 (free use, or no notice) to 1 (no use without permission, or an unknown licence), the greatest found.
    A null or empty text has no words and no notices. Malformed expressions are passed over.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        _scan(phrases or {}), "doc_id long, n_words long, notices array<struct<word: long, label: string, given: boolean>>, "
                              "labels array<string>, restriction double")


# Notices that every scan of the documents counts and locates.
DOCUMENT_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def document_licences(spark, tables_dir: str) -> DataFrame:
    """Where each document carries one of the common notices, and all its licences."""
    found = scan_licences(load_table(spark, tables_dir, "documents"), DOCUMENT_PHRASES).withColumn(
        "given", F.expr("filter(notices, n -> n.given)"))
    return found.select("doc_id", "n_words", F.size("given").cast("long").alias("n_base"),
                        F.array_min("given.word").alias("first_word"), F.array_max("given.word").alias("last_word"),
                        F.array_join(F.array_sort(F.array_distinct("given.label")), ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), F.col("restriction").alias("score"))
