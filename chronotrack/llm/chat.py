"""Format conversations with a template that is only ever called, never inspected.

Successive prefixes of a conversation are rendered and compared: what a turn adds to the
output is its span. A turn is rendered once more with a stand-in text, which shows where
inside its span the text lies. A template that changes what it wrote for earlier turns is
reported. Control strings inside texts are escaped so that they can't end a turn, and the
escape is undone when texts are read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

Turn = tuple[str, str]  # role, text

STAND_IN = "\ue000"  # a private-use character
# Turns per rendered block; a conversation costs this many times its length.
BLOCK_TURNS = 32


@dataclass(frozen=True)
class Template:
    """``render`` turns a list of turns into text; ``controls`` are the strings that mean something in it."""
    render: Callable[[list[Turn]], str]
    controls: tuple[str, ...]

    def _pattern(self, escaped: str) -> re.Pattern:
        heads = "|".join(f"(?<={re.escape(c[0])}){escaped}(?={re.escape(c[1:])})" for c in self.controls)
        return re.compile(heads)

    def escape(self, text: str) -> str:
        """Put one more backslash after the first character of each control string, escaped or not."""
        return self._pattern(r"\\*").sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._pattern(r"\\+").sub(lambda m: m[0][1:], text)


def _render_instructions(turns: list[Turn]) -> str:
    out = ["<s>"]
    for role, text in turns:
        if role == "assistant":
            out.append(f" {text}</s>")
        elif role == "user":
            out.append(f"[INST] {text} [/INST]")
        else:
            out.append(f"[SYS] {text} [/SYS]")
    return "".join(out)


INSTRUCTIONS = Template(_render_instructions, ("<s>", "</s>", "[INST]", "[/INST]", "[SYS]", "[/SYS]"))


@dataclass
class Formatted:
    text: str
    spans: list[tuple[int, int]]  # of each turn's own text in the output
    rewritten_at: int | None  # first turn that changed the output of earlier ones


def _added(render, turns: list[Turn], upto: int, before: str) -> tuple[str, int, int] | None:
    """Output after one more turn, and where its text starts and ends; None if earlier output changed."""
    role, text = turns[upto]
    after = render(turns[:upto + 1])
    probe = render(turns[:upto] + [(role, STAND_IN)])
    if not (after.startswith(before) and probe.startswith(before)):
        return None
    start = probe.find(STAND_IN, len(before))
    end = len(after) - (len(probe) - start - len(STAND_IN))
    return (after, start, end) if start >= 0 and after[start:end] == text else None


def locate_turns(render: Callable[[list[Turn]], str], turns: list[Turn]) -> Formatted:
    """Render a conversation and find each turn's text in the output.

    Blocks of turns are located on their own first. If their pieces together equal the whole
    output, that is the answer; otherwise all prefixes of the whole conversation are compared.
    Spans end before the first turn that rewrites history or changes its own text.
    """
    whole, empty = render(turns), render([])
    pieces, spans, at = [empty], [], len(empty)
    for first in range(0, len(turns), BLOCK_TURNS):
        block, before = turns[first:first + BLOCK_TURNS], empty
        for i in range(len(block)):
            found = _added(render, block, i, before)
            if found is None:
                break
            after, start, end = found
            pieces.append(after[len(before):])
            spans.append((at + start - len(before), at + end - len(before)))
            at, before = at + len(after) - len(before), after
    if len(spans) == len(turns) and "".join(pieces) == whole:
        return Formatted(whole, spans, None)
    before, spans = empty, []
    for i in range(len(turns)):
        found = _added(render, turns, i, before)
        if found is None:
            return Formatted(whole, [s for s in spans if whole.startswith(before[:s[1]])], i)
        before, start, end = found
        spans.append((start, end))
    return Formatted(whole, spans, None)


_TURNS = pa.list_(pa.struct([("role", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("trained", pa.bool_())]))


def format_conversations(turns: DataFrame, template: Template = INSTRUCTIONS, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One training text per conversation, with the place of every turn in it.

    Returns ``conv_id``, ``formatted``, ``turns`` (role, start and end character, ``trained`` for assistant texts)
    and ``rewritten_at`` (null unless the template rewrites history from that turn on). Turns are
    ordered by number, null first, then by role and text; repeated rows are repeated turns. A null
    role or text is empty, and rows without a conversation id form one conversation. Rows arrive sorted,
    so a task holds one conversation at a time.
    """
    def rows(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            yield from zip(*(batch.column(i).to_pylist() for i in range(3)))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, group in groupby(rows(batches), key=lambda r: r[0]):
            own = [(role, template.escape(text)) for _, role, text in group]
            found = locate_turns(template.render, own)
            placed = [{"role": role, "start": s, "end": e, "trained": role == "assistant"}
                      for (role, _), (s, e) in zip(own, found.spans)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([conv_id], pa.int64()), pa.array([found.text], pa.string()), pa.array([placed], _TURNS),
                 pa.array([found.rewritten_at], pa.int32())], ["conv_id", "formatted", "turns", "rewritten_at"])

    return (turns.select(F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
                         F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                         F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
            .mapInArrow(render, "conv_id long, formatted string, "
                                "turns array<struct<role: string, start: long, end: long, trained: boolean>>, "
                                "rewritten_at int"))


def read_back(formatted: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Digest what formatted conversations say, read from the output alone.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed of each turn), ``loss_chars`` and
    ``loss_sha256`` (all trained text, in order) and ``formatted_chars``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv_id, text, turns in zip(*(batch.column(i).to_pylist() for i in range(3))):
                own = [(t["role"], template.unescape(text[t["start"]:t["end"]]), t["trained"]) for t in turns]
                said = "".join(f"{role}\n{words}\n" for role, words, _ in own)
                loss = "".join(words for _, words, trained in own if trained)
                out.append((conv_id, len(own), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                            hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            columns = list(zip(*out)) or [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [
                "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "turns").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and check the result by reading it back."""
    return read_back(format_conversations(turns))
