"""Token ids of texts under a byte-level BPE vocabulary file.

``tiktoken`` gives the same ids as the tokenizer that the file describes,
several times faster. Texts that hold a special token's string, or characters
on which the Unicode tables of the two libraries could differ, go to the
described tokenizer itself.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

_PIECE = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
# Outside the blocks of Latin to Cyrillic, punctuation, currency, CJK, Hangul and emoji, whose classes are settled.
_UNSETTLED = re.compile("[^\\x00-\\u052f\\u2000-\\u206f\\u20a0-\\u20bf\\u3000-\\u9fef\\uac00-\\ud7a3\\U0001f300-\\U0001faff]")


def _byte_of_letter() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    def __init__(self, path: str):
        self._described = Tokenizer.from_file(path)
        self._described.no_truncation()
        self._described.no_padding()
        specials = {t.content for t in self._described.get_added_tokens_decoder().values()}
        self._special = re.compile("|".join(map(re.escape, specials)) or r"(?!)")
        letters = _byte_of_letter()
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in specials}
        self._fast = tiktoken.Encoding(path, pat_str=_PIECE, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` (null: none) as little-endian 32-bit integers."""
        if not text:
            return b""
        if self._special.search(text) or _UNSETTLED.search(text):
            ids = self._described.encode(text, add_special_tokens=False).ids
        else:
            ids = self._fast.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of the vocabulary at ``path``, loaded once per Python process."""
    return TextEncoder(path)
