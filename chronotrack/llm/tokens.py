"""Encode texts with a byte-level BPE vocabulary, remembering the ids of words already seen."""

from __future__ import annotations

import base64
import os
import re

import numpy as np

# How texts are cut before merging, as the vocabulary files state it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words remembered per Python worker.
REMEMBERED = 250_000

_UNEVEN = re.compile(r"[ \n](?=\s|\Z)")
_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Ids as bytes of a fixed integer type.

    The pattern always cuts before a space or line break that another character follows,
    so such words can be encoded one by one. Texts with runs of white space are
    encoded whole.
    """

    def __init__(self, path: str):
        import tiktoken
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.end_id = len(ranks)
        self.dtype = np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")
        self._encode = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary
        self._seen: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self._encode(text), self.dtype).tobytes()

    def encode(self, text: str) -> bytes:
        if _UNEVEN.search(text):
            return self._whole(text)
        head, *words = text.replace("\n", " \n").split(" ")
        if len(self._seen) > REMEMBERED:
            self._seen = {}
        seen = self._seen
        ids = [seen.get(w) for w in words]
        if None in ids:
            for i, found in enumerate(ids):
                if found is None:
                    w = words[i]
                    ids[i] = seen[w] = seen.get(w) or self._whole(w if w[0] == "\n" else " " + w)
        return (self._whole(head) if head else b"") + b"".join(ids)


def encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
