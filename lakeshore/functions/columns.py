"""Lenient casts, list columns and small arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str) -> Column:
    """True when the text is an optionally signed run of digits."""
    return _col(c).rlike(_WHOLE)


def to_int(c: Column | str, trim: bool = True) -> Column:
    """Text to a 32-bit integer; NULL for blanks, decimals, letters or overflow."""
    c = _col(c)
    if trim:
        c = F.regexp_replace(c, r"^\s+|\s+\z", "")
    return F.when(whole_number(c), c.try_cast("int"))


def to_bigint(c: Column | str, trim: bool = False) -> Column:
    """Text to a 64-bit integer; NULL unless the text is a whole number in range."""
    c = _col(c)
    if trim:
        c = F.regexp_replace(c, r"^\s+|\s+\z", "")
    return F.when(whole_number(c), c.try_cast("bigint"))


def split_list(c: Column | str, sep: str = "|") -> Column:
    """Split text on a literal one-character separator, keeping empty items."""
    return F.split(_col(c), "\\" + sep if sep in r".$|()[]{}^?*+\\" else sep, -1)


def join_fields(sep: str, *cols: Column | str) -> Column:
    """Join values with a separator; NULL when any value is NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)


def double_text(c: Column | str) -> Column:
    """A double as its shortest decimal text that reads back as the same value."""
    return _col(c).cast("string")


def ratio(a: Column | str, b: Column | str, integer: bool = False) -> Column:
    """``a / b`` as a true division (NULL for a zero divisor), or truncating."""
    a, b = _col(a), _col(b)
    if integer:
        return F.when(b != 0, F.call_function("div", a.cast("bigint"), b.cast("bigint")))
    return F.try_divide(a.cast("double"), b.cast("double"))
