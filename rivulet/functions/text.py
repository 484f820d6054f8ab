"""Column expressions for text lines and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.functions.parse import strip_cr

__all__ = ["strip_cr", "words", "starts_with", "first_field"]


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(line: str | Column) -> Column:
    """The non-empty pieces of ``line`` split on the single space character.

    Two spaces give no extra word; tabs, punctuation, case and Unicode form
    stay inside words unchanged. Returns ``array<string>`` in line order.
    """
    return F.filter(F.split(_c(line), " ", -1), lambda w: F.length(w) > 0)


def starts_with(line: str | Column, prefix: str) -> Column:
    """Case-sensitive prefix test with no trimming (null for a null line)."""
    return _c(line).startswith(prefix)


def first_field(line: str | Column) -> Column:
    """The part before the first single space (the whole line if none)."""
    return F.split(_c(line), " ", 2).getItem(0)
