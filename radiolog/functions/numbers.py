"""Lenient number parsing of the feed's signal and duration texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space skipped before a number: the characters a JavaScript number parse
# treats as white space or line ends.
_WS = r"[\t\n\x0B\f\r \u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF]"

# A number: optional sign, then Infinity or a decimal with optional exponent.
NUMBER = r"[+-]?(?:Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"

_LEADING = rf"^{_WS}*({NUMBER})"
_WHOLE = rf"^{_WS}*({NUMBER}){_WS}*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _to_double(text: Column) -> Column:
    return text.try_cast("double")


def leading_number(text) -> Column:
    """Value of the longest number at the start of the text (after white space);
    NaN when there is none. ``-101 dBm`` gives -101, ``n/a`` NaN."""
    value = _to_double(F.regexp_extract(_col(text), _LEADING, 1))
    return F.coalesce(value, F.lit(float("nan")))


def loss_rate_value(text) -> Column:
    """Loss percentage: the first ``%`` is deleted, then as :func:`leading_number`."""
    return leading_number(F.regexp_replace(_col(text), r"^([^%]*)%", "$1"))


def whole_number(text) -> Column:
    """The text, white space around it removed, must be one number in full; the
    value is rounded to single precision. Null otherwise (``2.5s``, ``n/a``)."""
    value = _to_double(F.regexp_extract(_col(text), _WHOLE, 1))
    return value.cast("float")
