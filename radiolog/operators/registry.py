"""Registry snapshots: cleaning, validation and version detection.

A *version* is the tuple ``(radio_id, callsign, name, surname, city, state,
country, remarks)`` with null and ``''`` counted as equal. The history holds each
version once, ever: a radio that returns to an earlier version adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolog import schemas
from radiolog.functions import parse_int32

MAX_CALLSIGN_LENGTH = 16
LOAD_ID_SHIFT = 1 << 32


def registry_rows(entries: DataFrame) -> DataFrame:
    """Typed, cleaned entries: ``radio_id`` read as a 32-bit integer (null when it
    cannot be), ``callsign`` as given, empty optional attributes as null."""
    return entries.select(
        "load_no",
        "pos",
        "loaded_at",
        parse_int32("radio_id").alias("radio_id"),
        "callsign",
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in schemas.OPTIONAL_ATTRIBUTES],
    )


def registry_rejects(entries: DataFrame) -> DataFrame:
    """Entries that invalidate their whole load: an unreadable radio ID, or a null
    callsign or one longer than 16 characters. An empty callsign is allowed."""
    reason = (
        F.when(parse_int32("radio_id").isNull(), F.lit("bad_radio_id"))
        .when(F.col("callsign").isNull() | (F.char_length("callsign") > MAX_CALLSIGN_LENGTH), F.lit("bad_callsign"))
    )
    return entries.select("load_no", "pos", "radio_id", "callsign", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def load_validity(entries: DataFrame) -> DataFrame:
    """Per load: ``n_entries`` and ``valid`` (no entry rejected). One aggregation."""
    bad = parse_int32("radio_id").isNull() | F.col("callsign").isNull() | (
        F.char_length("callsign") > MAX_CALLSIGN_LENGTH
    )
    return entries.groupBy("load_no").agg(
        F.count(F.lit(1)).alias("n_entries"),
        (F.sum(F.when(bad, 1).otherwise(0)) == 0).alias("valid"),
    )


def _with_key(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.coalesce(F.col(c), F.lit("")).alias(f"_k_{c}") for c in schemas.USER_ATTRIBUTES])


_KEY = ["radio_id"] + [f"_k_{c}" for c in schemas.USER_ATTRIBUTES]


def first_versions(rows: DataFrame, history: DataFrame, order: list[str]) -> DataFrame:
    """The first of ``rows`` by ``order`` for each version that ``history`` lacks: its
    ``radio_id`` and, as ``v``, the ``order`` columns and attributes."""
    keyed = _with_key(rows.filter(F.col("radio_id").isNotNull()))
    first = keyed.groupBy(*_KEY).agg(F.min(F.struct(*order, *schemas.USER_ATTRIBUTES)).alias("v"))
    stored = _with_key(history.select("radio_id", *schemas.USER_ATTRIBUTES)).select(*_KEY)
    return first.join(stored, on=_KEY, how="left_anti")


def added_versions(rows: DataFrame, history: DataFrame) -> DataFrame:
    """History rows that applying the valid loads in ``rows`` adds, in load order.

    ``rows`` are cleaned entries of valid loads. Applying loads one after another,
    each against the history plus what earlier loads added, adds a version exactly
    when it is not in the history and no earlier load held it; within a load the
    smallest position wins. So every load is resolved at once with one
    aggregation and one anti-join, and the answer does not depend on how many
    loads are applied per run.
    """
    new = first_versions(rows, history, ["load_no", "pos", "loaded_at"])
    return new.select(
        (F.col("v.load_no").cast("long") * F.lit(LOAD_ID_SHIFT) + F.col("v.pos")).alias("id"),
        "radio_id",
        *[F.col(f"v.{c}").alias(c) for c in schemas.USER_ATTRIBUTES],
        F.col("v.loaded_at").alias("updated_ts"),
        F.col("v.load_no").alias("load_no"),
    )
