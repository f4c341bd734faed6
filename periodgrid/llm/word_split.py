"""Pre-tokenisation that splits text into words at the same boundaries as tiktoken.

The ``regex`` module may support a newer Unicode version than tiktoken. A newly assigned letter would then
continue a word in ``regex`` but end it in tiktoken, so such characters are masked during splitting.
"""

from __future__ import annotations

import re
import sys
from functools import cache

import numpy as np
import regex
import tiktoken

# The last code point of the Basic Multilingual Plane (BMP), a noncharacter that Unicode will never assign.
UNASSIGNED = chr(0xFFFF)


class WordSplitter:
    """Splits text into matches of ``pattern``, treating ``unsupported_chars`` as unassigned code points."""

    def __init__(self, pattern: str, unsupported_chars: str) -> None:
        self._pattern = regex.compile(pattern)
        self._masks = dict.fromkeys(map(ord, unsupported_chars), UNASSIGNED)
        # Character classes use a lookup table only within the BMP, so match all other planes with a single range.
        bmp_chars = "".join(char for char in unsupported_chars if char < UNASSIGNED)
        self._suspects = re.compile(f"[{bmp_chars}\U00010000-\U0010ffff]")

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or self._masks.keys().isdisjoint(
            map(ord, self._suspects.findall(text))
        ):
            return self._pattern.findall(text, concurrent=False)
        matches = self._pattern.finditer(text.translate(self._masks), concurrent=False)
        return [text[match.start() : match.end()] for match in matches]


@cache
def too_new_for_tiktoken() -> str:
    """Return the characters that are assigned in ``regex`` but unassigned in tiktoken.

    Relies on tiktoken encoding only the text that its pattern matches.
    """
    code_points = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    assigned_chars = regex.sub(r"\p{C}+", "", code_points)
    byte_ranks = {bytes([value]): value for value in range(256)}
    encoding = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return encoding.decode(encoding.encode_ordinary(assigned_chars))
