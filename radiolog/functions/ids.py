"""Numeric IDs read out of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space allowed around an integer: space, TAB, LF, VT, FF, CR.
_INT_TEXT = r"^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dmr_id(label) -> Column:
    """Peer or radio ID in a label: the first run of four or more ASCII digits.

    -1 when the label is empty or has no such run; null when the number does not
    fit a signed 32-bit integer (the row is then rejected by validation); null
    label gives -1, as an absent label names no radio.
    """
    run = F.regexp_extract(F.coalesce(_col(label), F.lit("")), r"[0-9]{4,}", 0)
    return F.when(run == "", F.lit(-1)).otherwise(run.try_cast("int"))


def parse_int32(text) -> Column:
    """A decimal integer text in the signed 32-bit range, white space around it
    allowed; null for anything else (empty, non-numeric, too large)."""
    digits = F.regexp_extract(_col(text), _INT_TEXT, 1)
    return F.when(digits == "", F.lit(None).cast("int")).otherwise(digits.try_cast("int"))
