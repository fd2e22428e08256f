"""Count the tokens of texts under a unigram segmentation, once per distinct word.

New words are walked in sorted order, which visits the trie of all their prefixes depth
first: the forward scores of a shared prefix are computed once and stay on the path, and
the count where a word ends is stored. A text's count is the sum over its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from chronotrack.llm.tokens import vocabulary
from chronotrack.llm.words import groups, text_buffer
from chronotrack.session import load_table

SPACE = "▁"  # stands for the space before a word in the vocabulary
# Word counts remembered per Python worker.
REMEMBERED = 400_000

_loaded: dict[str, "WordCounter"] = {}


class WordCounter:
    """Token counts of words, each read as one space and its characters."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10.0
        self.known: dict[str, int] = {}

    @classmethod
    def load(cls, path: str) -> "WordCounter":
        """Read a vocabulary file. Its pieces are ordered by frequency; Zipf's law gives their log-probabilities."""
        if path not in _loaded:
            import sentencepiece
            pieces = sentencepiece.SentencePieceProcessor(model_file=path)
            plain = [i for i in range(len(pieces)) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
            # Single characters stand at the end of the file, whatever their frequency.
            whole = math.log(sum(1 / r for r in range(1, len(plain) + 1)))
            _loaded[path] = cls({pieces.id_to_piece(i): -math.log(r) - whole for r, i in enumerate(plain, 1)})
        return _loaded[path]

    def learn(self, words: set[str]) -> None:
        """Store the counts of new words. A character outside the vocabulary counts as its UTF-8 bytes."""
        scores, longest, known = self.scores, self.longest, self.known
        path, best, count = "", [0.0], [0]
        for word in sorted(words):
            text = SPACE + word
            same, most = 0, min(len(path), len(text))
            while same < most and path[same] == text[same]:
                same += 1
            del best[same + 1:], count[same + 1:]
            for end in range(same + 1, len(text) + 1):
                size = len(text[end - 1].encode("utf-8", "replace"))
                top, tokens = best[end - 1] + size * self.unknown, count[end - 1] + size
                for start in range(max(0, end - longest), end):
                    score = scores.get(text[start:end])
                    if score is not None and best[start] + score > top:
                        top, tokens = best[start] + score, count[start] + 1
                best.append(top)
                count.append(tokens)
            path = text
            known[word] = count[-1]

    def count(self, texts: list[str | None]) -> tuple[list[int], list[int]]:
        """Words and tokens of each text."""
        split = [(t or "").split() for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        self.learn(set().union(*split) - self.known.keys())
        get = self.known.__getitem__
        return [len(w) for w in split], [sum(map(get, w)) for w in split]


def count_tokens(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words and tokens of each text.

    Returns one row per input row: ``doc_id``, ``n_words`` (runs without white space) and ``n_tokens``.
    Null and empty texts have none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = WordCounter.load(vocabulary_path)
        for batch in batches:
            _, offsets = text_buffer(batch.column(1))
            for first, last in groups(offsets, 1 << 22):
                words, tokens = counter.count(batch.column(1).slice(first, last - first).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                    ["doc_id", "n_words", "n_tokens"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark, tables_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    return count_tokens(load_table(spark, tables_dir, "documents"), vocabulary("piece_bpe_32k.model"))
