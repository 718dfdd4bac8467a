"""Words and letters of whole texts, shared by the operators on documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word: a run of anything but a space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Translation of UTF-8 bytes that lower-cases A to Z alone.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Translation of UTF-8 bytes that lower-cases A to Z and blanks all other ASCII but letters.
LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in LOWER_ASCII)

#: The same, keeping digits.
WORDS_ONLY = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in LOWER_ASCII)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
