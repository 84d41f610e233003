"""Canonical talkgroup names derived from the raw destination text of a call."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Routing suffix stripped from the end of a destination, ignoring case: an optional
# "~2", then "-" and digits, or ".CC" optionally followed by "." and any text.
# (?s) lets "." cross line breaks and \z anchors at the very end of the text.
ROUTING_SUFFIX = r"(?is)(~2)?(-[0-9]+|\.CC(\..*)?)\z"

# Talkgroup aliases: literal, case-sensitive substring replacements, applied in
# this order after the suffix is removed.
TALKGROUP_ALIASES = (
    ("Audio Test 2", "Audio Test"),
    ("BC 1", "BC"),
    ("Bridge 2", "Bridge"),
    ("California 1", "California"),
    ("Cascades 1", "Cascades"),
    ("I.84", "I-84 2"),
    ("Idaho 1", "Idaho"),
    ("Inland 1", "Inland"),
    ("Oregon 1", "Oregon"),
    ("PNWR 2", "PNWR"),
    ("Parrot 1", "Parrot"),
    ("SoCal 2", "SoCal"),
)


def talkgroup(dest_group, aliases=TALKGROUP_ALIASES) -> Column:
    """Talkgroup of a raw destination: strip one routing suffix, then apply the aliases.

    The replacements work on substrings, so ``Oregon 10`` becomes ``Oregon0``; the
    rule is not idempotent and must be applied to raw text only once. Null stays null.
    """
    col = F.col(dest_group) if isinstance(dest_group, str) else dest_group
    out = F.regexp_replace(col, ROUTING_SUFFIX, "")
    for old, new in aliases:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def talkgroup_sql(column: str) -> str:
    """The talkgroup rule as a SQL expression (DuckDB / RE2 dialect), built from the
    same suffix pattern and alias list; used by reference queries in tests."""
    expr = f"regexp_replace({column}, '(?is)(~2)?(-[0-9]+|\\.CC(\\..*)?)$', '')"
    for old, new in TALKGROUP_ALIASES:
        expr = f"replace({expr}, '{old}', '{new}')"
    return expr
