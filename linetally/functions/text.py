"""Text, number and time expressions with exact, documented semantics.

All functions return built-in Spark Column expressions, so they run inside the
JVM under whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: space, TAB, LF, CR and form feed.  Vertical tab, no-break
# space and ideographic space are deliberately *not* separators.
WORD_SEPARATORS = " \t\n\r\f"
_WORD_REGEX = "[^" + WORD_SEPARATORS + "]+"

# Characters with a meaning in Java regular expressions.
_REGEX_META = set(".$|()[]{}^?*+\\")

_MICROS_PER_DAY = 86_400 * 1_000_000
_INT31 = 2**31


def _java_quote(text: str) -> str:
    """Quote ``text`` as a literal inside a Java regular expression."""
    if not text:
        return ""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def _java_replacement_literal(text: str) -> str:
    """Escape ``text`` for use as literal text in a Java regex replacement."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def split_fields(c: Column | str, sep: str) -> Column:
    """Split on a one-character separator, dropping trailing empty fields.

    ``"a,,b,,"`` gives ``["a", "", "b"]``, a line of separators only gives
    ``[]`` and the empty string gives ``[""]`` (one empty field).  A NULL input
    gives NULL, which explodes to nothing.
    """
    if len(sep) != 1:
        raise ValueError("split_fields takes a one-character separator")
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.rtrim(c, F.lit(sep))
    # A lone literal character (or an escaped metacharacter) keeps Java's
    # split on its no-regex fast path; a general pattern would be compiled
    # for every row.
    pattern = "\\" + sep if sep in _REGEX_META else sep
    return F.when((trimmed == F.lit("")) & (c != F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, pattern, -1)
    )


def split_words(c: Column | str) -> Column:
    """Array of the maximal runs of non-separator characters (never an empty word)."""
    c = F.col(c) if isinstance(c, str) else c
    # regexp_extract_all compiles its constant pattern once per task.
    return F.regexp_extract_all(c, F.lit(_WORD_REGEX), 0)


def code_points(c: Column | str) -> Column:
    """Array of the Unicode code points of a string, one string each ([] for '')."""
    c = F.col(c) if isinstance(c, str) else c
    return F.filter(F.split(c, "", -1), lambda ch: ch != F.lit(""))


def _bmp_decimal_digits() -> tuple[str, str]:
    """Every non-ASCII decimal digit (category Nd) of the Basic Multilingual
    Plane, paired with its ASCII digit; derived from the Unicode database."""
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


DECIMAL_DIGITS, DECIMAL_DIGIT_VALUES = _bmp_decimal_digits()


def parse_whole(c: Column | str, kind: str) -> Column:
    """Parse an optional sign followed by decimal digits into the integer type ``kind``.

    ASCII digits and any other BMP decimal digit (e.g. full-width) are accepted;
    leading zeros are ignored.  Anything else - padding, decimals, empty text,
    supplementary-plane digits, or a value outside the type's range -
    gives NULL, never an error.  ASCII input takes a fast path; only text
    holding other digits goes through the digit translation.
    """
    c = F.col(c) if isinstance(c, str) else c
    return (F.when(c.rlike(r"\A[+-]?[0-9]+\z"), c.try_cast(kind))
            .when(c.rlike(r"\A[+-]?\p{Nd}+\z"),
                  F.translate(c, DECIMAL_DIGITS, DECIMAL_DIGIT_VALUES).try_cast(kind)))


def parse_int32(c: Column | str) -> Column:
    """:func:`parse_whole` within the signed 32-bit range."""
    return parse_whole(c, "int")


def parse_field(c: Column, kind: str) -> Column:
    """A text field as a value of type ``kind``, NULL if it is not exactly such a value.

    Text stays as it is, integers follow :func:`parse_whole`, and other types
    follow Spark's casts but accept no padding.
    """
    if kind == "string":
        return c
    if kind in ("tinyint", "smallint", "int", "bigint"):
        return parse_whole(c, kind)
    return F.when(~c.rlike(r"\A[\x00-\x20]|[\x00-\x20]\z"), c.try_cast(kind))


def java_hash_shard(c: Column | str, n: int) -> Column:
    """``(s.hashCode() & Integer.MAX_VALUE) % n`` of a string, as an int.

    The hash is the polynomial ``sum(u_i * 31^(k-1-i))`` over the UTF-16 code
    units of the string in wrapping 32-bit arithmetic.  Masking the sign bit is
    the same as reducing modulo 2^31, which the fold does at every step, so the
    computation stays exact in 64-bit integers.
    """
    c = F.col(c) if isinstance(c, str) else c
    units = F.regexp_extract_all(F.hex(F.encode(c, "UTF-16BE")), F.lit("[0-9A-F]{4}"), 0)
    h = F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda acc, u: F.pmod(acc * 31 + F.conv(u, 16, 10).cast("bigint"), F.lit(_INT31)),
    )
    return F.pmod(h, F.lit(n)).cast("int")


def _wildcard_regex(pattern: str) -> str:
    return r"(?s)\A" + "(.*)".join(_java_quote(part) for part in pattern.split("*")) + r"\z"


def rename_wildcard(c: Column | str, old: str, new: str) -> Column:
    """Rewrite whole values of the form ``old`` into ``new``, ``*`` a wildcard.

    The text matched by each ``*`` of ``old`` carries over to the same ``*`` of
    ``new``.  Values already of the form ``new`` are left alone, so the rename
    is idempotent; values of neither form pass through unchanged.
    """
    c = F.col(c) if isinstance(c, str) else c
    old_parts, new_parts = old.split("*"), new.split("*")
    if len(old_parts) != len(new_parts):
        raise ValueError("old and new patterns need the same number of '*'")
    replacement = ""
    for i, part in enumerate(new_parts):
        replacement += _java_replacement_literal(part)
        if i < len(new_parts) - 1:
            replacement += f"${i + 1}"
    return F.when(c.rlike(_wildcard_regex(new)), c).otherwise(
        F.regexp_replace(c, _wildcard_regex(old), replacement)
    )


def rename_literal(c: Column | str, old: str, new: str) -> Column:
    """Replace a value exactly equal to ``old`` by ``new``; ``*`` is literal."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(old), F.lit(new)).otherwise(c)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def recency_key(written_at: Column | str = "written_at", line_id: Column | str = "line_id") -> Column:
    """Sort key for 'latest record': greatest written_at, NULL older than any
    time, then greatest line_id.  Compare with ``max``/``max_by``."""
    written_at = F.col(written_at) if isinstance(written_at, str) else written_at
    line_id = F.col(line_id) if isinstance(line_id, str) else line_id
    return F.struct(
        written_at.isNotNull().alias("has_time"),
        F.coalesce(F.unix_micros(written_at), F.lit(0).cast("bigint")).alias("time"),
        line_id.alias("line_id"),
    )
