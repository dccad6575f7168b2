"""Text helpers with line-splitting rules common to log tooling.

Comma-separated lines are split the way ``String.split`` on the JVM does it:
trailing empty tokens are dropped, a separator-only line has no tokens and
the empty line is one empty token.  Spark's own ``split`` keeps trailing
empties, so the difference is handled here with built-in expressions only.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, which JVM String.trim removes from both ends.
_CONTROL = "".join(map(chr, range(0x21)))
_INT_TEXT = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _java_quote(separator: str) -> str:
    """A Java regex matching ``separator`` literally."""
    return "".join("\\" + ch if re.match(r"[\\^$.|?*+()\[\]{}]", ch) else ch for ch in separator)


def split_tokens(text: Column | str, separator: str = ",") -> Column:
    """Split on a literal separator, dropping trailing empty tokens.

    ``'a,b,,'`` gives ``[a, b]``, ``',a,,b'`` gives ``['', a, '', b]``, ``',,'``
    gives ``[]``, ``''`` gives ``['']`` and NULL stays NULL.
    """
    text = _col(text)
    sep = _java_quote(separator)
    # Both ways pass over a long run of separators once.
    if len(separator) == 1:
        stripped = F.rtrim(text, F.lit(separator))
    else:
        stripped = F.regexp_replace(text, f"(?<!{sep})(?:{sep})++\\z", "")
    empty = F.array().cast("array<string>")
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when((stripped == "") & (text != ""), empty)
        .otherwise(F.split(stripped, sep, -1))
    )


def token_count(text: Column | str, separator: str = ",") -> Column:
    """Number of tokens of ``split_tokens``; NULL for NULL text."""
    text = _col(text)
    return F.when(text.isNotNull(), F.size(split_tokens(text, separator))).cast("int")


def trim_control(text: Column | str) -> Column:
    """Remove characters at or below U+0020 from both ends, like JVM ``trim``."""
    return F.btrim(_col(text), F.lit(_CONTROL))


def field_at(text: Column | str, separator: str, index: int, trim: bool = False) -> Column:
    """Zero-based field of a plain split (all empty fields kept); NULL when absent."""
    value = F.get(F.split(_col(text), _java_quote(separator), -1), index)
    return trim_control(value) if trim else value


def is_int32_text(text: Column | str) -> Column:
    """True when the text is an optional sign and ASCII digits within the 32-bit range."""
    text = _col(text)
    return F.coalesce(text.rlike(_INT_TEXT) & text.try_cast("int").isNotNull(), F.lit(False))


def int32_or_null(text: Column | str) -> Column:
    """Parse a signed 32-bit decimal integer; anything else gives NULL, never an error."""
    text = _col(text)
    return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))


def int32_or_fail(text: Column | str) -> Column:
    """Parse a signed 32-bit decimal integer, failing the query on any other non-NULL text.

    The strict counterpart of ``int32_or_null``, for inputs that must be clean;
    the error names the offending value.  NULL stays NULL.
    """
    text = _col(text)
    return (
        F.when(text.isNull(), F.lit(None).cast("int"))
        .when(is_int32_text(text), text.try_cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit("not a 32-bit integer: "), text)).cast("int"))
    )
