"""Texts cut into units that a byte-pair tokenizer encodes independently.

A unit is a run of white space with the run of other characters after it. No
split pattern of the supported tokenizers crosses from other characters to
white space, so the ids of a text are those of its units in a row. The
information separators U+001C to U+001F are no white space to tokenizers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

SPACE = r"[^\S\x1c-\x1f]"
OTHER = r"[\S\x1c-\x1f]"
UNIT = re.compile(f"{SPACE}*{OTHER}+|{SPACE}+")
WORD = re.compile(f"{OTHER}+")
UNIT_END = re.compile(f"{OTHER}(?={SPACE})")


def unit_blocks(text: str, pattern: re.Pattern = UNIT, most: int = 1 << 20) -> Iterator[list[str]]:
    """All units of the text, in blocks of about ``most`` characters, so that a very long text needs little memory.

    ``WORD`` as the pattern gives units without their white space.
    """
    start = 0
    while start < len(text):
        cut = UNIT_END.search(text, start + most) if len(text) - start > most else None
        end = cut.end() if cut else len(text)
        yield pattern.findall(text, start, end)
        start = end
