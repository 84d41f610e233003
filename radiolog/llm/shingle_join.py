"""Near-duplicate documents by exact Jaccard similarity of their word n-grams.

A grouped prefix join: if two sets are similar enough, the first few of their
members, in an order that puts rare n-grams first, must meet. Documents with equal
sets fall into one class, classes with equal prefixes and sizes into one group, and
only groups that share a prefix n-gram are looked at. Sizes and positions in the
prefix rule out most of those pairs, and small profiles of the sets most others; the
rest are verified on the whole sets.

Very large groups of copies never lead to all their pairs. Each shared n-gram first
compares its groups with one of them only; what that leaves in different components
is then compared in full, so no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolog.llm import words as W
from radiolog.llm.components import connected_components
from radiolog.llm.key_filter import possible_matches
from radiolog.llm.scratch import leaves_only_its_result, read_corpus_table, stored

#: Hash buckets in which n-grams are counted: 4 MB of counts, whatever the corpus size.
BUCKETS = 1 << 20
SLICES = 64
#: Parts of the hash range for which each document's n-grams are counted in its profile.
PROFILE_BITS = 6


def _ngram_blocks(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of rows: n-gram hashes, and each row's first and last index in them.
    A row with fewer words has one n-gram of all it has."""
    data, offsets = W.text_bytes(texts)
    for a, b in W.blocks(data, offsets):
        hashes, first = W.hashed_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], W.NOT_SPACE)
        grams = W.run_hashes(hashes, words)
        start, count = first[:-1], np.diff(first)
        short = np.flatnonzero((count > 0) & (count < words))
        whole = [W.run_hashes(hashes[start[i] : start[i] + count[i]], int(count[i]))[0] for i in short]
        end = np.maximum(start, start + count - words + 1)
        start = start.copy()
        start[short], end[short] = len(grams) + np.arange(len(short)), len(grams) + np.arange(len(short)) + 1
        yield np.concatenate([grams, np.array(whole, dtype=np.uint64)]), start, end


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])] if len(hashes) else hashes


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def ngram_frequencies(texts: DataFrame, words: int) -> np.ndarray:
    """How often the n-grams of each hash bucket occur in all ``texts``, as steps of a
    logarithmic scale. Only the order of n-grams depends on it, never a result."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for grams, _, _ in _ngram_blocks(batch.column(0), words):
                total += np.bincount(_bucket(grams), minlength=BUCKETS)
        parts = np.minimum(total, 2**32 - 1).astype(np.uint32).reshape(SLICES, -1)
        yield pa.RecordBatch.from_pydict({"slice": pa.array(range(SLICES), pa.int32()), "counts": [x.tobytes() for x in parts]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[k] = sums.get(k, 0) + np.frombuffer(part.as_py(), dtype=np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_pydict(
            {"slice": pa.array(sums.keys(), pa.int32()), "counts": pa.array([x.tobytes() for x in sums.values()], pa.binary())}
        )

    schema = "slice int, counts binary"
    rows = texts.mapInArrow(count, schema).repartition(16, "slice").mapInArrow(add, schema).collect()
    total = np.zeros((SLICES, BUCKETS // SLICES), dtype=np.int64)
    for row in rows:
        total[row["slice"]] = np.frombuffer(row["counts"], dtype=np.int64)
    return np.minimum(63, 2 * np.log2(np.maximum(total.ravel(), 1))).astype(np.uint8)


def _prefixes(documents: DataFrame, words: int, percent: int, frequencies) -> DataFrame:
    """Set size, two fingerprints of the whole set, its prefix, rare n-grams first, and its
    profile: how many members fall into each part of the hash range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = frequencies.value.astype(np.uint64) << np.uint64(58)
        for batch in batches:
            sizes, one, two, prefixes, profiles = [], [], [], [], []
            for grams, start, end in _ngram_blocks(batch.column(1), words):
                for a, b in zip(start, end):
                    own = _distinct(grams[a:b])
                    n = len(own)
                    keep = n - -(-percent * n // 100) + 1 if n else 0
                    order = levels[_bucket(own)] | (own >> np.uint64(6))
                    if keep < n:
                        order = np.partition(order, keep - 1)[:keep]
                    sizes.append(n)
                    one.append(own.sum(dtype=np.uint64))
                    two.append(W.mix(own).sum(dtype=np.uint64))
                    prefixes.append(np.sort(order).view(np.int64))
                    parts = (own >> np.uint64(64 - PROFILE_BITS)).astype(np.int64)
                    profiles.append(np.minimum(np.bincount(parts, minlength=1 << PROFILE_BITS), 32767).astype(np.int16))
            lengths = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            flat = np.concatenate(prefixes) if prefixes else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(one, dtype=np.uint64).view(np.int64)),
                    pa.array(np.array(two, dtype=np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(lengths), pa.array(flat)),
                    pa.array(profiles, pa.list_(pa.int16())),
                ],
                ["doc_id", "n_shingles", "sum_1", "sum_2", "prefix", "profile"],
            )

    schema = "doc_id long, n_shingles long, sum_1 long, sum_2 long, prefix array<long>, profile array<short>"
    return documents.mapInArrow(run, schema)


def _sets(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The whole n-gram sets of the documents in ``wanted`` and of a few others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for grams, start, end in _ngram_blocks(batch.column(1), words):
                sets = [_distinct(grams[a:b]).view(np.int64) for a, b in zip(start, end)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "grams"]
                )
                row += len(sets)

    return possible_matches(documents, "doc_id", wanted).mapInArrow(run, "doc_id long, grams array<long>")


def _alike(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those whose profiles rule a link out. Where one profile exceeds the
    other, at least that many n-grams are missing from the other set, so no link is lost."""
    profiles = possible_matches(docs.select("doc_id", "n_shingles", "profile"), "doc_id", _ends(pairs))
    both = pairs.join(profiles.toDF("a", "n_a", "profile_a"), "a").join(profiles.toDF("b", "n_b", "profile_b"), "b")
    surplus = F.zip_with("profile_a", "profile_b", lambda x, y: F.greatest(x.cast("long") - y, F.lit(0)))
    common = F.col("n_a") - F.aggregate(surplus, F.lit(0).cast("long"), lambda total, x: total + x)
    return both.filter(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)).select("a", "b").distinct()


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()


def _linked(documents: DataFrame, docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose whole sets are similar enough."""
    pairs = stored(_alike(docs, stored(pairs), percent))
    sets = stored(_sets(documents, _ends(pairs), words))
    both = pairs.join(sets.toDF("a", "grams_a"), "a").join(sets.toDF("b", "grams_b"), "b")
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    either = F.size("grams_a") + F.size("grams_b") - common
    return stored(both.filter(100 * common >= percent * either).select("a", "b"))


def _may_link(percent: int, n: str, at: str, other_n: str, other_at: str):
    """Whether sets of these sizes can be similar enough if the n-grams at these
    positions of their prefixes are the first they share."""
    sizes = (F.col(n), F.col(other_n))
    common = F.ceil(percent * (sizes[0] + sizes[1]) / (100 + percent) - 1e-9)
    return (
        (100 * F.least(*sizes) >= percent * F.greatest(*sizes))
        & (F.col(at) <= F.col(n) - common)
        & (F.col(other_at) <= F.col(other_n) - common)
    )


@leaves_only_its_result
def near_duplicate_components(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near duplicates among ``documents`` (``doc_id``, ``text``).

    Words are separated by ASCII white space and compared with A-Z lower-cased. Two
    documents link when ``100 * |common| >= percent * |either|`` for their sets of
    ``words``-word n-grams; a text with fewer words is one n-gram. Returns for each row
    ``doc_id, n_shingles, component_id``, the smallest ``doc_id`` that links lead to.

    Null, empty and blank texts have no n-grams and link with nothing. Rows without
    ``doc_id`` are returned with a null component. Rows that repeat a ``doc_id`` count as
    versions of one document, which links if any of them does. Other columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    frequencies = spark.sparkContext.broadcast(ngram_frequencies(documents.select("text"), words))
    docs = stored(_prefixes(documents, words, percent, frequencies))
    key = ["n_shingles", "sum_1", "sum_2"]

    classes = (
        docs.filter("n_shingles > 0 and doc_id is not null")
        .groupBy(*key, F.xxhash64("prefix").alias("prefix_hash"))
        .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"))
    )
    classes = stored(classes)
    groups = classes.groupBy("n_shingles", "prefix_hash").agg(F.min("class_id").alias("group_id"))
    members = stored(classes.join(groups, ["n_shingles", "prefix_hash"]).select("class_id", "group_id"))
    prefixes = stored(docs.join(groups.select(F.col("group_id").alias("doc_id"), "n_shingles"), ["doc_id", "n_shingles"]).select("doc_id", "n_shingles", "prefix"))
    postings = prefixes.select("doc_id", "n_shingles", F.posexplode("prefix").alias("at", "gram"))

    hubs = postings.groupBy("gram").agg(F.count("*").alias("n"), F.min(F.struct("at", "doc_id", "n_shingles")).alias("hub"))
    hubs = stored(hubs.filter("n > 1").drop("n"))
    shared = stored(possible_matches(postings, "gram", hubs).join(hubs, "gram"))
    stars = shared.select("*", F.col("hub.at").alias("hub_at"), F.col("hub.n_shingles").alias("hub_n")).filter(
        (F.col("doc_id") != F.col("hub.doc_id")) & _may_link(percent, "n_shingles", "at", "hub_n", "hub_at")
    )
    pairs = stars.select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b")).union(
        members.filter("class_id <> group_id").select("group_id", "class_id")
    )
    links = _linked(documents, docs, pairs.distinct(), words, percent)
    found = connected_components(links)

    # What the stars left apart: members of all groups that share an n-gram, by component.
    placed = members.join(found, F.col("class_id") == F.col("node"), "left").select(
        "group_id", "class_id", F.coalesce("component", "class_id").alias("own")
    )
    several = members.filter("class_id <> group_id").select(F.col("group_id").alias("doc_id")).distinct()
    spread = (
        shared.select("gram", "at", "n_shingles", F.col("doc_id").alias("group_id"))
        .union(prefixes.join(several, "doc_id", "left_semi").select(F.col("prefix")[0], F.lit(0), "n_shingles", "doc_id"))
        .join(placed, "group_id")
        .drop("group_id")
    )
    spread = stored(spread)
    apart = spread.groupBy("gram").agg(F.min("own").alias("low"), F.max("own").alias("high"), F.min(F.struct("at", "own")).alias("main"))
    apart = spread.join(apart.filter("low < high").select("gram", F.col("main.own").alias("main")), "gram")
    apart = stored(apart)
    other = apart.filter("own <> main").select("gram", *[F.col(c).alias(f"{c}_b") for c in ("at", "n_shingles", "class_id", "own")])
    # Sizes and positions that may link are found first. An n-gram that very many documents
    # have, such as one of a common template, has few of them, and mostly none that fit.
    places = apart.select("gram", "n_shingles", "at").distinct()
    fitting = places.join(other.select("gram", "n_shingles_b", "at_b").distinct(), "gram").filter(
        _may_link(percent, "n_shingles", "at", "n_shingles_b", "at_b")
    )
    rest = apart.join(fitting, ["gram", "n_shingles", "at"]).join(other, ["gram", "n_shingles_b", "at_b"]).filter(
        (F.col("own") != F.col("own_b")) & ((F.col("own") == F.col("main")) | (F.col("class_id") < F.col("class_id_b")))
    )
    rest = rest.select(F.least("class_id", "class_id_b").alias("a"), F.greatest("class_id", "class_id_b").alias("b")).distinct()
    more = _linked(documents, docs, rest.join(pairs.distinct(), ["a", "b"], "left_anti"), words, percent)
    if not more.isEmpty():
        found = connected_components(links.union(more))

    changed = (
        classes.join(found, F.col("class_id") == F.col("node"), "left")
        .filter("copies > 1 or component < class_id")
        .select(*key, F.coalesce("component", "class_id").alias("component_id"))
    )
    return docs.join(changed, key, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among the documents of a data root: at least 90 of 100 distinct
    three-word sequences in common."""
    return near_duplicate_components(read_corpus_table(spark, root, "documents"), words=3, percent=90)
