"""Text normal forms used to key and compare chart entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything but letters, digits, underscore and white space (Unicode aware).
_NON_WORD = r"(?U)[^\p{L}\p{N}_\s]"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind (tabs included)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def key_form(c) -> Column:
    """Lower-cased, space-trimmed text; the key of tracks in stored tables."""
    return F.lower(F.trim(_col(c)))


def light_form(c) -> Column:
    """Light normal form: lower-case, strip, drop punctuation (null -> '')."""
    x = strip_ws(F.lower(F.coalesce(_col(c), F.lit(""))))
    return F.regexp_replace(x, _NON_WORD, "")


def full_form(c) -> Column:
    """Full normal form used to link chart entries to catalog tracks.

    Lower-case and strip; delete each shortest parenthesised span; delete from
    the whole word ``feat`` to the end; drop punctuation; collapse white space
    and trim.  Accents, ``featuring`` and ``ft`` survive; null becomes ''.
    """
    x = strip_ws(F.lower(F.coalesce(_col(c), F.lit(""))))
    x = F.regexp_replace(x, r"\(.*?\)", "")
    x = F.regexp_replace(x, r"(?U)\bfeat\.?\b.*$", "")
    x = F.regexp_replace(x, _NON_WORD, "")
    return F.trim(F.regexp_replace(x, r"(?U)\s+", " "))


def long_words(c, min_len: int = 4) -> Column:
    """Distinct space-separated words of at least ``min_len`` characters."""
    words = F.split(_col(c), " ")
    return F.array_distinct(F.filter(words, lambda w: F.length(w) >= min_len))


# Separators cutting an artist credit down to its primary artist, tried in
# this order, case-sensitive.
PRIMARY_ARTIST_SEPARATORS = ["&", "Featuring", "featuring", ",", "X", "x", " and ", " And "]


def primary_artist(c, separators=PRIMARY_ARTIST_SEPARATORS) -> Column:
    """Cut a credit at each separator in turn, keeping the part before it."""
    x = strip_ws(_col(c))
    for sep in separators:
        x = strip_ws(F.substring_index(x, sep, 1))
    return x
