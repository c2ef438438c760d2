"""Column expressions over text, all counted in Unicode code points.

Spark strings are UTF-8 and its ``length``/``substring`` count code points, and
Java regular expressions match a character outside the Basic Multilingual
Plane as one unit, so ``regexp_extract_all(s, '(?s).', 0)`` splits a string
into code points in linear time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A segment ends after each ideographic full stop or comma, which it keeps;
# text after the last mark is the last segment. Nothing else cuts.
SEGMENT_PATTERN = "[^。、]*[。、]|[^。、]+"

# One code point, line breaks included.
CODE_POINT_PATTERN = "(?s)."


def code_point_chars(text: Column) -> Column:
    """array<string>: the code points of ``text`` as one-character strings."""
    return F.regexp_extract_all(text, F.lit(CODE_POINT_PATTERN), F.lit(0))


def code_point_value(char: Column) -> Column:
    """int: the code point of a one-character string."""
    return F.ascii(char)


def segments(text: Column) -> Column:
    """array<string>: the sentence segments of ``text``; empty text gives []."""
    return F.regexp_extract_all(text, F.lit(SEGMENT_PATTERN), F.lit(0))


def positions(n: Column) -> Column:
    """array<int>: 0 .. n-1, and [] when n is 0 (``sequence(0, -1)`` is not empty)."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def lemma(base_form: Column, surface_form: Column) -> Column:
    """The dictionary form, or the surface when the word is unknown."""
    return F.coalesce(base_form, surface_form)
