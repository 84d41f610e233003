"""Benchmark passages in training documents, found through a positional inverted index.

The index holds a posting (document, position, term) for every training word that the
benchmark uses, and each document's length. To look up a passage, the postings of its
rarest words are shifted by their offsets in it and intersected; the few places that are
left are compared word by word with the text. Where the rare words occur close together
but not as in the passage, the place is reported as a proximity match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolog.llm.key_filter import possible_matches
from radiolog.llm.scratch import leaves_only_its_result, read_corpus_table, stored

#: Words in a window, and how many of its rarest words the index is asked for.
WINDOW = 10
RAREST = 3
#: Words within which the rarest words of a window make a proximity match.
NEAR = 30
#: Benchmark terms up to which their list is sent to every task (some 100 bytes each);
#: longer lists are joined by a shuffle.
BROADCAST_TERMS = 200_000
#: Stands for a missing document id inside the index.
NO_ID = -(2**63)
_KEY = ["doc_key", "text_hash"]


def words_of(text: Column) -> Column:
    """Words of a text, A-Z lower-cased: ASCII letters and digits and all non-ASCII
    characters belong to words. Null has no words."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower())
    )
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _keyed(documents: DataFrame) -> DataFrame:
    """Documents with a key that also tells apart different texts under one id."""
    return documents.select(
        "doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_key"), F.xxhash64("text").alias("text_hash")
    )


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``phrase, words, item_id``: every run of ``window`` words of the items; an item
    with fewer words is one run. Repeated rows count once, null texts not at all."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    runs = items.filter(F.size("all") > 0).select("item_id", "all", F.explode(starts).alias("start"))
    runs = runs.select("item_id", F.slice("all", F.col("start"), F.lit(window)).alias("words"))
    return runs.select(F.array_join("words", " ").alias("phrase"), "words", "item_id").distinct()


def build_index(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``doc_key, text_hash, at, term`` of the given terms in all documents,
    stored. The empty term marks the position after a document's last word."""
    terms = stored(terms.select("term").union(documents.sparkSession.createDataFrame([("",)], "term string")).distinct())
    small = terms.count() <= BROADCAST_TERMS
    postings = _keyed(documents).select(*_KEY, F.posexplode(F.array_append(words_of(F.col("text")), F.lit(""))).alias("at", "term"))
    return stored(postings.join(F.broadcast(terms) if small else terms, "term").select(*_KEY, "at", "term"))


def _lookups(index: DataFrame, windows: DataFrame) -> DataFrame:
    """For each window the rarest of its words with their offsets; windows with a word
    that no document has are left out."""
    counts = stored(index.filter("term <> ''").groupBy("term").agg(F.count("*").alias("n")))
    places = windows.select("phrase", F.posexplode("words").alias("offset", "term")).distinct()
    ranked = (
        places.join(counts, "term", "left")
        .groupBy("phrase")
        .agg(F.sort_array(F.collect_list(F.struct("n", "offset", "term"))).alias("places"))
        .filter("places[0].n is not null")
    )
    rarest = F.slice("places", 1, RAREST)
    return ranked.select("phrase", F.size(rarest).alias("wanted"), F.posexplode(rarest).alias("rank", "place")).select(
        "phrase", "wanted", "rank", "place.offset", "place.term"
    )


def _places(index: DataFrame, lookups: DataFrame) -> DataFrame:
    """Where the rarest word of a window stands in a document, and whether its next
    rarest words stand near there (``near``) or just as in the window (``exact``)."""
    small = lookups.count() <= BROADCAST_TERMS
    lookups = F.broadcast(lookups) if small else lookups
    lead = index.join(lookups.filter("rank = 0"), "term").select(
        *_KEY, F.xxhash64("phrase").alias("window"), "wanted", (F.col("at") - F.col("offset")).alias("start")
    )
    lead = stored(lead)
    others = lookups.filter("rank > 0").select(F.xxhash64("phrase").alias("window"), "rank", "offset", "term")
    due = F.col("start") + F.col("offset")
    cells = F.array_distinct(F.array(F.floor((due - NEAR) / 64), F.floor((due + NEAR) / 64)))
    due = lead.join(others, "window").select(*_KEY, "window", "start", "rank", "term", due.alias("due"), F.explode(cells).alias("cell"))
    listed = index.join(lookups.filter("rank > 0").select("term").distinct(), "term", "left_semi")
    listed = possible_matches(listed, "text_hash", lead).withColumn("cell", F.floor(F.col("at") / 64))
    met = due.join(listed, [*_KEY, "term", "cell"]).filter(F.abs(F.col("at") - F.col("due")) <= NEAR)
    met = met.groupBy(*_KEY, "window", "start").agg(
        F.countDistinct("rank").alias("n_near"), F.countDistinct(F.when(F.col("at") == F.col("due"), F.col("rank"))).alias("n_exact")
    )
    found = lead.join(met, [*_KEY, "window", "start"], "left").filter("wanted = 1 or n_near = wanted - 1")
    phrases = lookups.select("phrase", F.xxhash64("phrase").alias("window")).distinct()
    return found.join(phrases, "window").select(
        *_KEY, "phrase", "start", F.lit(True).alias("near"), F.expr("wanted = 1 or n_exact = wanted - 1").alias("exact")
    )


def _verified(documents: DataFrame, places: DataFrame) -> DataFrame:
    """Candidate ``places`` compared with the documents' own words: per document the
    occurring phrases and the number of words they cover."""
    places = places.groupBy(*_KEY).agg(F.collect_set(F.struct("start", "phrase", "length")).alias("places"))
    places = stored(places)
    texts = possible_matches(_keyed(documents), "text_hash", places).join(places, _KEY).select(*_KEY, "places", F.array(words_of(F.col("text"))).alias("words"))
    same = F.transform(
        "words",
        lambda words: F.filter("places", lambda p: F.array_join(F.slice(words, p.start + 1, p.length), " ") == p.phrase),
    )[0]
    found = texts.select(*_KEY, same.alias("found")).filter(F.size("found") > 0)
    covered = F.flatten(F.transform("found", lambda p: F.sequence(p.start, p.start + p.length - 1)))
    return found.select(
        *_KEY, F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), F.array_distinct("found.phrase").alias("phrases")
    ).distinct()


@leaves_only_its_result
def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which benchmark items have a window of ten words in which documents.

    Returns for each row of ``documents``: ``doc_id, n_words, n_hit`` (words inside an
    occurring window), ``n_items`` and ``item_ids`` (items with such windows, sorted as
    text), ``n_near_items`` (items of which the rarest words of a window stand within
    some thirty words of each other, exact matches included), and ``text_hash``, the
    ``xxhash64`` of the text, to join the answer to texts that have no id.

    Null and empty texts have no words, an empty benchmark hits nothing, and repeated
    rows are answered alike. Items without an id count as hits but are not listed. Other
    columns are ignored.
    """
    windows = stored(benchmark_windows(benchmark))
    index = build_index(documents, windows.select(F.explode("words").alias("term")))
    lookups = stored(_lookups(index, windows))
    places = stored(_places(index, lookups))
    items = windows.filter("item_id is not null").select("phrase", "item_id")
    close = places.filter("near").select(*_KEY, "phrase").distinct().join(items, "phrase").groupBy(*_KEY).agg(F.countDistinct("item_id").alias("n_near_items"))
    exact = places.filter("exact and start >= 0").select(*_KEY, "phrase", "start").distinct()
    lengths = F.size(F.split("phrase", " "))
    verified = stored(_verified(documents, exact.select(*_KEY, "start", "phrase", lengths.alias("length"))))
    named = (
        verified.select(*_KEY, F.explode("phrases").alias("phrase"))
        .join(items, "phrase")
        .groupBy(*_KEY)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    per_text = (
        verified.select(*_KEY, "n_hit").join(named, _KEY, "left").join(close, _KEY, "full")
    )
    sizes = index.filter("term = ''").select(*_KEY, F.col("at").cast("long").alias("n_words"))
    return sizes.join(stored(per_text), _KEY, "left").select(
        F.when(F.col("doc_key") != NO_ID, F.col("doc_key")).alias("doc_id"),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("n_near_items", F.lit(0).cast("long")).alias("n_near_items"),
        "text_hash",
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Documents of a data root that hold passages of its benchmark, with a checksum of
    the item ids instead of their list."""
    found = find_benchmark_passages(read_corpus_table(spark, root, "documents"), read_corpus_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near_items",
    )
