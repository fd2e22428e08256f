"""Language identification of texts that may mix languages.

Each word gets a score per language from hashed letter trigrams. The script of a word
(by ranges of code points) leaves only languages that are written in it. A Viterbi
path over the words, which pays a penalty for every switch, labels spans; the
language that covers most letters is the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from chronotrack.llm.words import groups, text_buffer
from chronotrack.session import load_table

# Inclusive ranges of code points of the scripts told apart; other letters form a script of their own.
SCRIPTS = [
    ("latin", 0x0041, 0x024F), ("greek", 0x0370, 0x03FF), ("cyrillic", 0x0400, 0x052F), ("armenian", 0x0530, 0x058F),
    ("hebrew", 0x0590, 0x05FF), ("arabic", 0x0600, 0x077F), ("devanagari", 0x0900, 0x097F), ("bengali", 0x0980, 0x09FF),
    ("tamil", 0x0B80, 0x0BFF), ("thai", 0x0E00, 0x0E7F), ("georgian", 0x10A0, 0x10FF), ("hangul", 0x1100, 0x11FF),
    ("latin", 0x1E00, 0x1EFF), ("kana", 0x3040, 0x30FF), ("han", 0x3400, 0x9FFF), ("hangul", 0xAC00, 0xD7AF),
]
FEATURES = 1 << 15
SWITCH_PENALTY = 15.0
# A language keeps a script that holds at least this share of its training words.
SCRIPT_SHARE = 0.01
SCRIPT_MISMATCH = -20.0
# Most labelled texts that the trigram model is fitted on.
FIT_ROWS = 50_000

_names = list(dict.fromkeys(name for name, _, _ in SCRIPTS))


# Set for characters that belong to a word only behind a letter: vowel signs, accents and joiners.
MARK = 1 << 31
JOINERS = (0x200C, 0x200D)


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letter of each code point of the first two planes (0: not part of a word), and its script."""
    lower, script = np.zeros(0x20000, np.uint32), np.full(0x20000, len(_names), np.uint8)
    for c in range(0x20000):
        if chr(c).isalpha():
            small = chr(c).lower()
            lower[c] = ord(small) if len(small) == 1 else c
        elif c > 0x7F and (category(chr(c))[0] == "M" or c in JOINERS):
            lower[c] = c | MARK
    for name, first, last in SCRIPTS:
        script[first:last + 1] = _names.index(name)
    return lower, script


def _drop_lone_marks(letters: np.ndarray) -> None:
    """Clear marks that no letter of their word precedes."""
    inside, letter = letters > 0, (letters > 0) & (letters < MARK)
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    before = np.cumsum(letter) - letter
    at = np.flatnonzero(inside)
    first = starts[np.searchsorted(starts, at, side="right") - 1]
    letters[at[(before[at] == before[first]) & ~letter[at]]] = 0


_loaded: list = []


def read_words(raw: np.ndarray, offsets: np.ndarray):
    """Letter trigram features, word starts, word scripts and letters, and each text's first word and character."""
    if not _loaded:
        _loaded.extend(_tables())
    lower, script = _loaded
    data = raw[offsets[0]:offsets[-1]]
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = heads[offsets - offsets[0]]
    small = np.where(codes < 0x20000, codes, 0)
    letters = np.zeros(len(codes) + 3, np.uint64)
    letters[2:-1] = lower[small]
    letters[2:-1][(codes >= 0x20000) & (codes < 0x33480)] = 0x4E00  # rarer Han characters
    if letters.max() >= MARK:
        _drop_lone_marks(letters)
    inside = letters > 0
    begins = inside[2:-1] & ~inside[1:-2]
    firsts = chars[:-1][chars[:-1] < len(codes)]
    begins[firsts] = inside[2:-1][firsts]
    starts = np.flatnonzero(begins)
    mixed = letters[2:] * np.uint64(0x9E3779B97F4A7C15) + letters[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed += letters[:-2] * np.uint64(0x165667B19E3779F9)
    features = (mixed >> np.uint64(49)).astype(np.int32)[:len(codes)]
    # A trigram counts if it ends in a letter or closes a word.
    counts = inside[2:-1] | inside[1:-2]
    total = np.concatenate([[0], np.cumsum(inside[2:-1])])
    word_script = script[small[starts]] if len(starts) else np.empty(0, np.uint8)
    sizes = np.diff(np.append(total[starts], total[-1]))
    return features, counts, starts, word_script, sizes, np.searchsorted(starts, chars), chars


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram and script counts of each language in a partition; scripts follow the trigrams."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column(0).to_pylist()
        raw, offsets = text_buffer(batch.column(1))
        for first, last in groups(offsets):
            features, counts, _, scripts, _, at, chars = read_words(raw, offsets[first:last + 1])
            for i in range(last - first):
                own = sums.setdefault(langs[first + i], np.zeros(FEATURES + len(_names) + 1, np.int64))
                part = slice(chars[i], chars[i + 1])
                own[:FEATURES] += np.bincount(features[part][counts[part]], minlength=FEATURES)
                own[FEATURES:] += np.bincount(scripts[at[i]:at[i + 1]], minlength=len(_names) + 1)
    for lang, own in sums.items():
        used = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()),
                                          pa.array(own[used])], ["lang", "feature", "n"])


class LanguageModel:
    def __init__(self, langs: list[str], counts: np.ndarray):
        self.langs = langs
        grams, scripts = counts[:, :FEATURES] + 0.5, counts[:, FEATURES:]
        self.scores = np.ascontiguousarray(np.log(grams / grams.sum(axis=1, keepdims=True)).T.astype(np.float32))
        share = scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1)
        fits = share >= SCRIPT_SHARE
        fits[:, ~fits.any(axis=0)] = True  # a script that no language knows tells nothing
        self.script_scores = np.where(fits, 0.0, SCRIPT_MISMATCH).T.astype(np.float64)

    def words(self, features, counts, starts, scripts) -> np.ndarray:
        """Scores of each word (rows) in each language."""
        out = np.empty((len(starts), len(self.langs)))
        for k in range(len(self.langs)):
            each = self.scores[:, k][features]
            each[~counts] = 0
            out[:, k] = np.add.reduceat(each, starts, dtype=np.float64)
        return out + self.script_scores[scripts]


def fit_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
                  fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Fit the trigram model on labelled texts, at most about ``fit_rows`` of them, picked by a hash of the id.

    Rows without a label or text are left out.
    """
    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"),
                       F.xxhash64(id_col).alias("pick")).where("lang is not null and text is not null")
    total = rows.select("lang").count()
    if total > fit_rows:
        rows = rows.where(F.pmod("pick", F.lit(1_000_000)) < int(1_000_000 * fit_rows / total))
    counted = (rows.select("lang", "text").mapInArrow(_count, "lang string, feature int, n long")
               .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counted["lang"].unique())
    counts = np.zeros((len(langs), FEATURES + len(_names) + 1))
    counts[np.searchsorted(langs, counted["lang"]) if langs else [], counted["feature"]] = counted["n"]
    return LanguageModel(langs, counts)


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> list[tuple[int, int]]:
    """The best labelling of words as (first word, label) spans, each switch costing ``penalty``."""
    main = int(np.argmax(scores.sum(axis=0)))
    gain = np.cumsum(scores - scores[:, main:main + 1], axis=0)
    low = np.minimum.accumulate(np.vstack([np.zeros(scores.shape[1]), gain[:-1]]), axis=0)
    # Two neighbouring stretches in other languages may share one switch, so each has to pay for half.
    if (gain - low).max() <= penalty / 2:
        return [(0, main)]
    best, back = [0.0] * scores.shape[1], []
    for row in scores.tolist():
        top = max(best)
        source, floor = best.index(top), top - penalty
        back.append((source, [b < floor for b in best]))
        best = [(b if b >= floor else floor) + s for b, s in zip(best, row)]
    label, spans = best.index(max(best)), []
    for i in range(len(back) - 1, -1, -1):
        source, switched = back[i]
        if switched[label] and i:
            spans.append((i, label))
            label = source
    spans.append((0, label))
    return spans[::-1]


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))


def _label(model):
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        for batch in batches:
            raw, offsets = text_buffer(batch.column(1))
            langs, scores, spans = [], [], []
            for first, last in groups(offsets):
                features, counts, starts, scripts, sizes, at, chars = read_words(raw, offsets[first:last + 1])
                words = m.words(features, counts, starts, scripts) if len(starts) and m.langs else None
                for i in range(last - first):
                    x, y = at[i], at[i + 1]
                    if x == y or words is None:
                        langs.append("und" if x == y else None), scores.append(0.0), spans.append([])
                        continue
                    path = best_path(words[x:y])
                    cuts = [p for p, _ in path] + [int(y - x)]
                    covered = np.zeros(len(m.langs))
                    for (start, k), end in zip(path, cuts[1:]):
                        covered[k] += sizes[x + start:x + end].sum()
                    k = int(np.argmax(covered))
                    total = words[x:y].sum(axis=0)
                    sure = 1 / np.exp(np.clip(total - total[k], -50, 50)).sum() if len(path) == 1 else 1.0
                    langs.append(m.langs[k]), scores.append(float(sure * covered[k] / covered.sum()))
                    place = [int(starts[x + c] - chars[i]) for c in cuts[:-1]] + [int(chars[i + 1] - chars[i])]
                    spans.append([{"start": a, "end": b, "lang": m.langs[k]}
                                  for (_, k), a, b in zip(path, place, place[1:])])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()),
                                              pa.array(scores, pa.float64()), pa.array(spans, _SPANS)],
                                             ["doc_id", "lang_pred", "score", "spans"])
    return label


def label_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of each text and of its spans.

    Returns one row per input row: ``doc_id``, ``lang_pred`` (``und`` if the text is null or has
    no letter, null if the model knows no language), ``score`` (share of letters in that language, less if another is nearly as
    likely) and ``spans`` (start and end character, language). Repeated rows are labelled alike.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_label(docs.sparkSession.sparkContext.broadcast(model)),
                            "doc_id long, lang_pred string, score double, "
                            "spans array<struct<start: long, end: long, lang: string>>")


def held_out(id_col: str = "doc_id"):
    """A fixed quarter of all ids, which no model here learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Predicted language of every document; the model never sees labels of held-out documents."""
    docs = load_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    return label_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
