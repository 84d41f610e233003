"""Callsigns that are probably misspelt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolog.operators.views import current_users
from radiolog.plans.tables import id_history


def _without_one_character(callsign: str):
    """The callsign itself and every text that is left when one character goes. Two texts
    one edit apart always share one of these."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.char_length(callsign)),
        lambda i: F.concat(F.substring(F.col(callsign), F.lit(1), i - 1), F.substring(F.col(callsign), i + 1, F.char_length(callsign))),
    )
    return F.array_distinct(F.array_append(shorter, F.col(callsign)))


def callsign_typos(spark: SparkSession, root: str) -> DataFrame:
    """Callsigns of a single radio that are one edit away from one that several radios have,
    if the owner seems the same: by name, or because the radio once had the other callsign.

    Callsigns are compared upper-cased. They meet over the texts that deleting one character
    leaves, of which each has as many as it has characters, so no pairs of all callsigns are
    formed and no text brings more than a few hundred callsigns together.
    """
    history = id_history(spark, root)
    users = current_users(history).select(
        "radio_id", *[F.upper(c).alias(c) for c in ("callsign", "name", "surname")]
    ).filter("callsign <> ''")
    counts = users.groupBy("callsign").agg(F.count("*").alias("n_radios"), F.min("radio_id").alias("radio_id"))
    keyed = counts.withColumn("key", F.explode(_without_one_character("callsign")))
    several = keyed.filter("n_radios > 1").select("key", F.col("callsign").alias("likely_callsign"), "n_radios")
    pairs = keyed.filter("n_radios = 1").select("key", "radio_id", "callsign").join(several, "key").drop("key").distinct()
    pairs = pairs.filter(F.levenshtein("callsign", "likely_callsign") == 1)

    owners = users.filter("name is not null and surname is not null")
    named = owners.select(F.col("callsign").alias("likely_callsign"), "name", "surname", F.lit(True).alias("same_name")).distinct()
    before = history.select("radio_id", F.upper("callsign").alias("likely_callsign"), F.lit(True).alias("had_before")).distinct()
    found = (
        pairs.join(users.select("radio_id", "name", "surname"), "radio_id")
        .join(named, ["likely_callsign", "name", "surname"], "left")
        .join(before, ["radio_id", "likely_callsign"], "left")
        .fillna(False, ["same_name", "had_before"])
    )
    return found.filter("same_name or had_before").select(
        "radio_id", "callsign", "likely_callsign", "n_radios", "same_name", "had_before"
    )


CALLSIGN_TYPOS_SQL = """
WITH {current_users},
users AS (SELECT radio_id, upper(callsign) AS callsign, upper(name) AS name, upper(surname) AS surname FROM current_users WHERE callsign <> ''),
counts AS (SELECT callsign, count(*) AS n_radios FROM users GROUP BY callsign),
pairs AS (SELECT u.*, m.callsign AS likely_callsign, m.n_radios FROM users u JOIN counts c ON c.callsign = u.callsign AND c.n_radios = 1
          JOIN counts m ON m.n_radios > 1 AND levenshtein(u.callsign, m.callsign) = 1),
signs AS (SELECT radio_id, callsign, likely_callsign, n_radios,
  EXISTS (SELECT 1 FROM users o WHERE o.callsign = p.likely_callsign AND o.name = p.name AND o.surname = p.surname) AS same_name,
  EXISTS (SELECT 1 FROM id_history h WHERE h.radio_id = p.radio_id AND upper(h.callsign) = p.likely_callsign) AS had_before FROM pairs p)
SELECT * FROM signs WHERE same_name OR had_before
"""
