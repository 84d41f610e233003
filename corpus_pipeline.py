"""From raw documents to training batches.

Five stages clean a document collection for language-model training. Each takes the
documents that the one before kept, and its result is stored before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolog.llm.byte_language import UNKNOWN, fit, held_out, predicted_languages
from radiolog.llm.decontamination import WINDOW, find_benchmark_passages, words_of
from radiolog.llm.key_filter import possible_matches, without
from radiolog.llm.length_buckets import pack_by_length, token_count
from radiolog.llm.personal_data import find_personal_data, redact
from radiolog.llm.scratch import read_corpus_table, small_batches, stored
from radiolog.llm.shingle_join import near_duplicate_components

#: Mean probability from which a predicted language replaces the one that a document has.
CLEAR_LANGUAGE = 0.7


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language (null, or no letter in them) and name the language
    of the others. Where the prediction is not clear, a language that a document comes with
    stays."""
    with small_batches(spark):
        named = stored(predicted_languages(docs, fit(docs.filter(~held_out()))))
    clear = F.when(F.col("score") >= CLEAR_LANGUAGE, F.col("lang_pred"))
    kept = named.filter(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.coalesce(clear, "lang", "lang_pred"))
    return kept.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates
    (five-word sequences, similarity 0.8), and one row of each id."""
    found = near_duplicate_components(docs, words=5, percent=80)
    ids = found.filter("doc_id is not null").groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count("*").alias("n"))
    odd = stored(ids.filter("first < doc_id or n > 1"))
    again = possible_matches(docs, "doc_id", odd).join(odd.filter("first = doc_id"), "doc_id", "left_semi")
    one = again.groupBy("doc_id").agg(F.min_by(F.struct(*docs.columns), F.xxhash64("text")).alias("row")).select("row.*")
    return without(docs, "doc_id", odd).unionByName(one)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item. Shorter items,
    which could be everyday phrases, drop nothing."""
    items = read_corpus_table(spark, sf_dir, "benchmark").filter(F.size(words_of(F.col("text"))) >= WINDOW)
    found = find_benchmark_passages(docs, items)
    leaks = stored(found.filter("n_hit > 0").select("text_hash").distinct())
    return without(docs.withColumn("text_hash", F.xxhash64("text")), "text_hash", leaks).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    clean = redact(find_personal_data(docs))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents into batches of similar lengths."""
    return pack_by_length(docs.select("doc_id", token_count(F.col("text")).alias("n_tokens")))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data redaction", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data root; the packed documents."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
