"""Words of a text as built-in expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Everything in ASCII that is neither a digit nor a lower-case letter.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def plain_words(text: Column) -> Column:
    """The lower-case words of ``text``: runs of digits, letters and non-ASCII characters."""
    return F.array_remove(F.split(ascii_lower(text), NO_WORD), "")


def neighbours(words: Column, width: int) -> Column:
    """For each position the ``width`` words from there on, null past the end."""
    return F.arrays_zip(
        *[(words if i == 0 else F.slice(words, i + 1, F.size(words))).alias(f"w{i}") for i in range(width)]
    )
