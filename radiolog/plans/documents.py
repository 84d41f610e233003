"""Loading registry snapshots from the JSON documents that the registry publishes.

A document is an object whose ``users`` array lists every registered radio. It is loaded
whole or, if anything in it is wrong, not at all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radiolog import schemas, sources
from radiolog.functions import parse_int32
from radiolog.operators import registry as reg
from radiolog.plans.registry import store_load_outcomes
from radiolog.plans.tables import id_history
from radiolog.sinks import checkpoint_dir, exists, publish_folder

#: Versions added by documents, one folder for each document.
DOCUMENT_HISTORY = T.StructType(
    [T.StructField("doc_id", T.LongType()), T.StructField("pos", T.LongType()), T.StructField("radio_id", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in schemas.USER_ATTRIBUTES]
    + [T.StructField("updated_ts", T.TimestampType())]
)


def _attribute(name: str) -> Column:
    """A user's attribute as text, numbers and others as JSON prints them. Optional attributes
    are missing when empty, false or the number 0."""
    value = F.try_variant_get("user", f"$.{name}", "variant")
    kind = F.schema_of_variant(value)
    text = F.when(kind == "STRING", F.try_variant_get("user", f"$.{name}", "string")).when(kind != "VOID", F.to_json(value))
    if name not in schemas.OPTIONAL_ATTRIBUTES:
        return text
    missing = (text == "") | ((kind == "BOOLEAN") & (text == "false")) | (~kind.isin("STRING", "BOOLEAN") & (text.try_cast("double") == 0))
    return F.when(~F.coalesce(missing, F.lit(False)), text)


def document_entries(documents: DataFrame) -> DataFrame:
    """One row for each user that ``documents`` list, all values as text, with its place in
    the list; a document that cannot be read, or lists nobody, has one row without a
    place, and ``readable`` tells which.

    A document is readable if it is one JSON object with an array ``users``, all of objects.
    Half of a surrogate pair, which no text can hold, becomes a question mark.
    """
    # Parsing ends with the first value, so the document is put into a list, which also has
    # to end as it should.
    parsed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "document", F.lit(', "end"]'))), "$", "array<variant>")
    users = F.when(F.size(parsed) == 2, F.try_variant_get(F.get(parsed, 0), "$.users", "array<variant>"))
    listed = documents.select("doc_id", "delivered_at", users.alias("users"))
    listed = listed.select("doc_id", "delivered_at", F.col("users").isNotNull().alias("readable"), F.posexplode_outer("users").alias("pos", "user"))
    is_object = F.coalesce(F.schema_of_variant("user").startswith("OBJECT"), F.col("pos").isNull())
    return listed.select(
        "doc_id",
        "delivered_at",
        (F.col("readable") & is_object).alias("readable"),
        F.col("pos").cast("long").alias("pos"),
        *[_attribute(c).alias(c) for c in ("radio_id", *schemas.USER_ATTRIBUTES)],
    )


def document_outcomes(entries: DataFrame, added: DataFrame) -> DataFrame:
    """Per document: users listed, whether it was accepted, and versions added."""
    bad = parse_int32("radio_id").isNull() | F.col("callsign").isNull() | (F.char_length("callsign") > reg.MAX_CALLSIGN_LENGTH)
    checked = entries.groupBy("doc_id", "delivered_at").agg(
        F.count("pos").alias("n_entries"), (F.every("readable") & (F.count_if(F.col("pos").isNotNull() & bad) == 0)).alias("accepted")
    )
    counts = added.groupBy("doc_id").agg(F.count("*").alias("n_added"))
    return checked.join(counts, "doc_id", "left").fillna(0, ["n_added"])


def added_by_documents(entries: DataFrame, history: DataFrame) -> DataFrame:
    """The versions that accepted documents add to ``history``, in order of delivery."""
    none = entries.select("doc_id").limit(0)
    accepted = document_outcomes(entries, none).filter("accepted").select("doc_id")
    rows = entries.filter("pos is not null").join(accepted, "doc_id", "left_semi").withColumn("radio_id", parse_int32("radio_id"))
    new = reg.first_versions(rows, history, ["delivered_at", "doc_id", "pos"])
    return new.select(
        "v.doc_id", "v.pos", "radio_id", *[f"v.{c}" for c in schemas.USER_ATTRIBUTES], F.col("v.delivered_at").alias("updated_ts")
    )


def _entries(spark: SparkSession, root: str) -> DataFrame:
    """Entries of all documents, stored so that each document is parsed once."""
    checkpoint_dir(spark)
    documents = sources.read_table(spark, sources.table_path(root, "registry_documents"), schemas.REGISTRY_DOCUMENTS)
    return document_entries(documents).checkpoint(eager=True)


def load_registry_documents(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Add the published registry documents to the version history; return the rows added.

    Each document's rows appear under ``target`` as one folder ``doc_id=<n>`` in a single
    rename, in order of delivery. A run that stopped on the way is completed by the next,
    and loading a document again adds nothing. What became of each document is kept beside
    the table (:func:`radiolog.plans.registry.read_load_outcomes`)."""
    target = (target or f"{sources.work_root(spark)}/document_history").rstrip("/")
    attributes = ["radio_id", *schemas.USER_ATTRIBUTES]
    stored = sources.read_table(spark, target, DOCUMENT_HISTORY).select(*attributes)
    checkpoint_dir(spark)
    history = id_history(spark, root).select(*attributes).unionByName(stored)
    entries = _entries(spark, root)
    added = added_by_documents(entries, history).checkpoint(eager=True)
    order = added.groupBy("doc_id").agg(F.min("updated_ts").alias("at")).orderBy("at", "doc_id")
    staging = f"{target}/_staging-{uuid.uuid4().hex}"
    added.hint("rebalance", "doc_id").write.partitionBy("doc_id").parquet(staging)
    for row in order.toLocalIterator():
        folder = f"doc_id={row['doc_id']}"
        if exists(spark, f"{target}/{folder}") or not publish_folder(spark, f"{staging}/{folder}", f"{target}/{folder}"):
            raise FileExistsError(f"{target}/{folder} was written by another load")
    store_load_outcomes(document_outcomes(entries, added), target)
    return added


def registry_document_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per published document: users listed, whether it is accepted, and the versions that
    it adds to the stored history."""
    entries = _entries(spark, root)
    return document_outcomes(entries, added_by_documents(entries, id_history(spark, root)))
