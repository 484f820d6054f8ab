"""Column expressions for parsing raw text fields.

All of them are built-in expressions, so they stay inside whole-stage code
generation; none raises on bad input, they return null instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A signed decimal integer: optional minus, ASCII digits only. \z, unlike $, takes no line end.
SIGNED_DIGITS = r"\A-?[0-9]+\z"
# An integer with an optional sign of either kind.
SIGNED_OR_PLUS_DIGITS = r"\A[+-]?[0-9]+\z"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line: str | Column) -> Column:
    """Drop one trailing carriage return, keeping every other character."""
    line = _c(line)
    return F.when(line.endswith("\r"),
                  line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def trim_blanks(s: str | Column) -> Column:
    """Trim spaces and tabs (only those) from both ends."""
    return F.btrim(_c(s), F.lit(" \t"))


def strict_long(s: str | Column) -> Column:
    """Text to a signed 64-bit integer: optional minus and ASCII digits.

    Anything else, including values outside the 64-bit range, gives null.
    """
    s = _c(s)
    return F.when(s.rlike(SIGNED_DIGITS), s.try_cast("long"))


def strict_int(s: str | Column) -> Column:
    """Text to a 32-bit integer: optional ``+``/``-`` and ASCII digits only.

    No surrounding spaces, no other digit forms; out-of-range values and
    nulls give null.
    """
    s = _c(s)
    unsigned = F.regexp_replace(s, r"^\+", "")
    return F.when(s.rlike(SIGNED_OR_PLUS_DIGITS), unsigned.try_cast("int"))


def canonical_text(n: str | Column) -> Column:
    """Canonical decimal text of an integer: no plus, no leading zeros."""
    return _c(n).cast("string")


def plain_decimal(x: str | Column) -> Column:
    """Shortest text of a double without an exponent, such as ``12.0`` or ``18136794.5``.

    For magnitudes from 1e-18 to 1e20; others are null if they need an exponent.
    """
    short = _c(x).cast("string")
    plain = F.regexp_replace(short.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(short.contains("E"), plain).otherwise(short)


def key_value_pair(line: str | Column) -> Column:
    """Parse a ``key,value`` line into ``struct(key long, value long)``.

    One trailing carriage return is dropped, the line is split on commas
    and must have exactly two fields; each field, trimmed of spaces and
    tabs, must be an optional minus and ASCII digits within 64 bits.
    Lines that fail give a null struct.
    """
    parts = F.split(strip_cr(line), ",", -1)
    k = strict_long(trim_blanks(F.get(parts, 0)))
    v = strict_long(trim_blanks(F.get(parts, 1)))
    ok = (F.size(parts) == 2) & k.isNotNull() & v.isNotNull()
    return F.when(ok, F.struct(k.alias("key"), v.alias("value")))


def with_key_value(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``key`` and ``value`` parsed from ``key,value`` lines (null if invalid).

    Same rules as ``key_value_pair``, computed in stages - split once, trim
    each field once, then test and convert - so no piece of the line is
    parsed twice.
    """
    others = [F.col(c) for c in df.columns]
    a = df.select(*others, F.split(strip_cr(line), ",", -1).alias("_kv_p"))
    b = a.select(*others, (F.size("_kv_p") == 2).alias("_kv_two"),
                 trim_blanks(F.get(F.col("_kv_p"), 0)).alias("_kv_f0"),
                 trim_blanks(F.get(F.col("_kv_p"), 1)).alias("_kv_f1"))
    c = b.select(*others, "_kv_two", strict_long("_kv_f0").alias("_kv_k"),
                 strict_long("_kv_f1").alias("_kv_v"))
    ok = F.col("_kv_two") & F.col("_kv_k").isNotNull() & F.col("_kv_v").isNotNull()
    return c.select(*others, F.when(ok, F.col("_kv_k")).alias("key"),
                    F.when(ok, F.col("_kv_v")).alias("value"))


def valid_key_values(df: DataFrame, line: str = "line") -> DataFrame:
    """Rows whose line parses, with ``key`` and ``value`` added.

    Invalid rows are dropped by an ``inline`` of a one-element array, null
    for them, rather than a filter, which the optimizer would otherwise push
    below the staged parse and evaluate twice.
    """
    parsed = with_key_value(df, line)
    others = [c for c in parsed.columns if c not in ("key", "value")]
    packed = F.when(F.col("key").isNotNull(), F.array(F.struct(*others, "key", "value")))
    return parsed.select(F.inline(packed))


def delimited_fields(line: str | Column, fields: list[tuple[str, int, str]],
                     sep: str = ",", strict: bool = False) -> Column:
    """Pick typed fields out of a delimited line by position.

    ``fields`` lists ``(name, position, type)`` with 0-based positions, for
    example ``[("id", 0, "int"), ("name", 1, "string")]``. The line is split
    on the literal ``sep`` (trailing empty fields are kept). Leniently, a
    missing field or a value that does not convert gives null; with
    ``strict`` a bad value raises, as a hand-written parser would.
    Returns a struct with the named fields.
    """
    parts = F.split(_c(line), _regex_literal(sep), -1)
    cols = []
    for name, pos, typ in fields:
        if strict:
            raw = parts.getItem(pos)
            val = raw if typ == "string" else raw.cast(typ)
        else:
            raw = F.get(parts, pos)
            val = raw if typ == "string" else raw.try_cast(typ)
        cols.append(val.alias(name))
    return F.struct(*cols)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".[]{}()\*+?^$|" else ch for ch in sep)
