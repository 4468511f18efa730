"""Text normalisation for dimensions and id checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Leading or trailing white space, Unicode white space included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ALL_SPACE = r"(?U)^\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_upper(c) -> Column:
    """Upper-case ASCII letters only; other characters are left as they are."""
    return F.translate(_col(c), _LOWER, _UPPER)


def strip_space(c) -> Column:
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def norm_country(c) -> Column:
    """Trimmed, ASCII-upper-cased country code; empty or null gives null."""
    v = ascii_upper(strip_space(c))
    return F.when(v != "", v)


def is_blank(c) -> Column:
    """True for an empty or all-white-space string (null gives null)."""
    return _col(c).rlike(_ALL_SPACE)
