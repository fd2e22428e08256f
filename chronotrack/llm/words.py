"""Hash the words of whole Arrow string columns at once, without a Python object per word.

A column arrives as one byte buffer with offsets. Each byte gets a random 64-bit
value, values are weighted by powers of an odd number and summed cumulatively, so
the hash of any word is the difference of two sums divided by a power. Words
are equal exactly when their bytes are (letters A-Z count as a-z), but for
64-bit collisions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in groups of about this many bytes, which keeps temporaries in
# the CPU's cache. A longer text is a group of its own.
GROUP_BYTES = 1 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_class(separators: list[range]) -> np.ndarray:
    is_word = np.ones(256, dtype=bool)
    for r in separators:
        is_word[r.start:r.stop] = False
    return is_word


# Runs of anything but ASCII white space.
SPACED_WORDS = _byte_class([range(0x20, 0x21), range(0x09, 0x0E)])
# Runs of ASCII letters and digits and of all characters beyond ASCII.
PLAIN_WORDS = _byte_class([range(0x00, 0x30), range(0x3A, 0x61), range(0x7B, 0x80)])
PLAIN_WORDS[0x41:0x5B] = True


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[0x41:0x5B] = values[0x61:0x7B]
    return values


_VALUES = _byte_values()
_powers: dict[str, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    key = str(base)
    have = _powers.get(key)
    if have is None or len(have) < n:
        size = max(n, GROUP_BYTES)
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if size > GROUP_BYTES:
            return have  # one very long text: its table is not kept
        _powers[key] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text in them; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw, offsets


def groups(offsets: np.ndarray, limit: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with at most ``limit`` bytes together, or a single longer text."""
    n, first = len(offsets) - 1, 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def hash_words(raw: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some texts, and where each text's words begin (one more entry than texts)."""
    base, end = int(offsets[0]), int(offsets[-1])
    data, cuts = raw[base:end], offsets - base
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = is_word[data]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[cuts[:-1][cuts[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[cuts[1:][cuts[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * _power_table(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends + 1] - sums[starts]) * _power_table(_INVERSE, len(data))[starts]
    return mix(hashes), np.searchsorted(starts, cuts)


def hash_runs(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of ``k`` consecutive words; runs may cross from text to text."""
    n = len(words) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(k):
        total = total * np.uint64(_BASE) + words[i:i + n]
    return mix(total)


def hash_sequence(words: np.ndarray) -> np.uint64:
    """Hash of one whole sequence of words, equal to ``hash_runs`` of that length."""
    return hash_runs(words, len(words))[0]
