"""Text decoding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_decode_lenient(text: Column) -> Column:
    """URL-decode like a web form: '+' is a space, %XY a byte, a stray '%' stays.

    Bytes that are not valid UTF-8 become U+FFFD.  A '%' not followed by two hex
    digits is escaped first so the JVM decoder never throws.
    """
    escaped = F.regexp_replace(text, r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(escaped)


def has_url_escapes(text: Column) -> Column:
    """Whether URL-decoding changes the text, or may do so."""
    return text.contains("%") | text.contains("+")
