"""Near-duplicate embeddings by nearest-neighbour descent.

Each vector keeps a short list of its nearest neighbours. The lists start from vectors on
the same side of a few random hyperplanes and improve by comparing the neighbours of
neighbours. A list full of links gets as many places again for vectors that do not link, so
that a group of near copies still sees what lies around it.

After each descent an audit compares a fixed number of vectors with all others. While too many
of their links are missing, further hyperplanes start another descent from the lists so far.
Where the audit meets too few links to judge by, the number of hyperplanes is calculated.

Every comparison also returns which vectors the links in it connect, however many there are,
so links that find no place in a short list still join components. The links inside each
component are then counted in blocks: even a very large group of near copies never becomes a
list of pairs. Equal vectors are compared only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolog.llm.components import connected_components
from radiolog.llm.scratch import leaves_only_its_result, read_corpus_table, stored

NEIGHBOURS = 8
#: Sets of hyperplanes that start a descent.
TABLES = 4
#: Vectors compared at once in one task, and those whose links are counted at once.
BLOCK = 512
COUNTED_BLOCK = 2048
#: Vectors that the audit compares with all others. They are held in memory by every task.
AUDITED = 2048
#: Of those, how many must have links for the share of links found to be trusted.
ENOUGH_LINKED = 50
#: Share of the links that must be found, on average over the audited vectors that have any.
RECALL = 0.99
#: Where the audit meets too few links: least probability that two vectors at the threshold
#: are compared.
EXPECTED_RECALL = 0.999
#: Two vectors and their cosine, or null for two that links connect, perhaps over others.
_EDGE = "a long, b long, near double"


def _unit(vectors: pa.Array | pa.ListArray) -> np.ndarray:
    """Rows of equal length, scaled to length 1 in double precision."""
    x = np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(len(vectors), -1)
    x = x / np.maximum(np.abs(x).max(axis=1, keepdims=True), np.finfo(float).tiny)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _connected(linked: np.ndarray) -> np.ndarray:
    """The first row that each row is connected with, by a symmetric matrix of links."""
    first = np.arange(len(linked))
    while True:
        lower = np.minimum(first, np.where(linked, first, len(first)).min(axis=1, initial=len(first)))
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def _nearest(ids: np.ndarray, x: np.ndarray, threshold: float, out: list[tuple[np.ndarray, ...]]) -> None:
    """Add to ``out`` the nearest neighbours of each row among the others, the nearest that do
    not link where all of those do, and one edge without a cosine for each row that links
    connect with an earlier one."""
    k = min(NEIGHBOURS, len(ids) - 1)
    if k > 0:
        near = x @ x.T
        np.fill_diagonal(near, -2)
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        best_near = np.take_along_axis(near, best, 1)
        out.append((np.repeat(ids, k), ids[best].ravel(), best_near.ravel()))
        full = np.flatnonzero(best_near.min(axis=1) >= threshold)
        apart = np.where(near[full] < threshold, near[full], -2)
        others = np.argpartition(-apart, k - 1, axis=1)[:, :k]
        others_near = np.take_along_axis(apart, others, 1)
        row, place = np.nonzero(others_near > -2)
        out.append((ids[full[row]], ids[others[row, place]], others_near[row, place]))
        own = np.flatnonzero(best_near.max(axis=1) >= threshold)
        first = own[_connected(near[np.ix_(own, own)] >= threshold)]
        later = first != own
        out.append((ids[own[later]], ids[first[later]], np.full(later.sum(), np.nan)))


def _edges(out: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    a, b, near = (np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(near, pa.float64(), from_pandas=True)], ["a", "b", "near"])


def _groups_nearest(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Nearest neighbours inside each row's list of (id, vector)."""
    for batch in batches:
        out: list[tuple[np.ndarray, ...]] = []
        for group in batch.column(0):
            members = group.values
            _nearest(members.field("vec_id").to_numpy(zero_copy_only=False), _unit(members.field("x")), threshold, out)
        yield _edges(out)


def _best_lists(edges: DataFrame, threshold: float) -> DataFrame:
    """The nearest ``NEIGHBOURS`` of every vector, as many again that do not link where all of
    those do, and all edges without a cosine."""
    ranked = edges.groupBy("a", "b", F.isnull("near").alias("connected")).agg(F.max("near").alias("near"))
    lists = ranked.groupBy("a").agg(
        F.sort_array(F.collect_list(F.when(~F.col("connected"), F.struct("near", "b"))), asc=False).alias("all"),
        F.collect_list(F.when(F.col("connected"), F.struct("near", "b"))).alias("connected"),
    )
    nearest, apart = F.slice("all", 1, NEIGHBOURS), F.filter("all", lambda e: e["near"] < threshold)
    full = F.get("all", F.lit(NEIGHBOURS - 1))["near"] >= threshold
    kept = F.concat(F.when(full, F.concat(nearest, F.slice(apart, 1, NEIGHBOURS))).otherwise(nearest), "connected")
    return stored(lists.select("a", F.explode(kept).alias("x")).select("a", "x.b", "x.near"))


def _in_pairs_of_blocks(rows: DataFrame, block: int, *keys: str) -> DataFrame:
    """Deal the rows of each key into blocks ``own`` of about ``block`` rows, and repeat them so that every two
    blocks ``i`` and ``j`` of a key, also equal ones, come together."""
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = rows.join(sizes, list(keys)).withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    sides = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return sides.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})


class _Sample:
    """``AUDITED`` vectors, chosen by a hash of their id, in memory: ``ids`` and unit vectors
    ``x`` by length of the vectors, and the ``centre`` of each length."""

    def __init__(self, vectors: DataFrame):
        rows = vectors.select("vec_id", "x").orderBy(F.xxhash64("vec_id"), "vec_id").limit(AUDITED).toArrow().combine_chunks()
        ids, x = rows["vec_id"].to_numpy(), rows["x"].combine_chunks()
        self.parts = {n: (ids[own], _unit(x.take(pa.array(own)))) for n, own in _by_length(x)}

    def centre(self, length: int) -> np.ndarray | float:
        return self.parts[length][1].mean(axis=0) if length in self.parts else 0.0

    def spread(self) -> float:
        """Least mean squared distance of unit vectors from their centre."""
        return min((1 - float(np.square(self.centre(n)).sum()) for n, (ids, _) in self.parts.items() if len(ids) > 1), default=1.0)


def _by_length(x: pa.ListArray) -> list[tuple[int, np.ndarray]]:
    """The rows of each length."""
    lengths = np.diff(x.offsets.to_numpy())
    return [(int(n), np.flatnonzero(lengths == n)) for n in np.unique(lengths)]


def _hyperplanes(count: int, threshold: float, spread: float) -> tuple[int, int]:
    """Number of hyperplanes in a set, and of sets, with which two vectors at the threshold
    are on the same side of a whole set at least once with ``EXPECTED_RECALL``. They are seen
    from the centre of all vectors, which widens the angle between them if all vectors share
    a direction."""
    planes = int(np.log2(max(1, 4 * count / BLOCK)))
    angle = np.arccos(max(0.0, 1 - (1 - threshold) / max(spread, 1e-9)))
    together = (1 - angle / np.pi) ** planes
    return planes, 1 if together == 1 else int(np.ceil(np.log(1 - EXPECTED_RECALL) / np.log1p(-together)))


def _starting_edges(vectors: DataFrame, sample: _Sample, bits: int, tables: range, threshold: float) -> DataFrame:
    """Neighbours among vectors on the same side of random hyperplanes through their centre. All vectors of a side
    are compared with each other, those of a large one in pairs of blocks."""

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros((len(batch), len(tables)), dtype=np.int64)
            for n, own in _by_length(batch.column(1)):
                planes = np.hstack([np.random.default_rng([table, n]).normal(size=(n, bits)) for table in tables])
                x = _unit(batch.column(1).take(pa.array(own))) - sample.centre(n)
                side = (x @ planes > 0).reshape(len(own), len(tables), bits)
                codes[own] = (side << np.arange(bits)).sum(axis=2) + (n << 32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(codes), pa.list_(pa.int64()))], ["vec_id", "x", "codes"])

    rows = vectors.select("vec_id", "x").mapInArrow(sides, "vec_id long, x array<double>, codes array<long>")
    rows = _in_pairs_of_blocks(rows.select("vec_id", "x", F.posexplode("codes").alias("table", "side")), BLOCK, "table", "side")
    rows = rows.filter("i < j or blocks = 1")
    groups = rows.groupBy("table", "side", "i", "j").agg(F.collect_list(F.struct("vec_id", "x")).alias("members"))
    return groups.select("members").mapInArrow(lambda batches: _groups_nearest(batches, threshold), _EDGE)


def _refined(lists: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Lists after comparing all neighbours of each vector, in either direction, with each
    other. Vectors that very many others name take a hashed selection of those."""
    near = lists.filter("near is not null")
    named = near.select(F.col("b").alias("a"), F.col("a").alias("b"))
    named = named.groupBy("a", F.pmod(F.xxhash64("b"), F.lit(NEIGHBOURS)).alias("slot")).agg(F.min("b").alias("b")).select("a", "b")
    around = near.select("a", "b").union(named).union(near.select("a", "a")).distinct()
    members = around.join(vectors.select(F.col("vec_id").alias("b"), "x"), "b")
    groups = members.groupBy("a").agg(F.collect_list(F.struct(F.col("b").alias("vec_id"), "x")).alias("members"))
    found = groups.select("members").mapInArrow(lambda batches: _groups_nearest(batches, threshold), _EDGE)
    return _best_lists(lists.union(found), threshold)


def _descended(lists: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Lists refined until that hardly brings nearer neighbours."""
    while True:
        before = lists.agg(F.count("near"), F.sum("near")).first()
        lists = _refined(lists, vectors, threshold)
        after = lists.agg(F.count("near"), F.sum("near")).first()
        if (after[1] or 0) - (before[1] or 0) <= 0.02 * (after[0] or 1):
            return lists


def _audited(vectors: DataFrame, components: DataFrame, sample: _Sample, threshold: float) -> DataFrame:
    """Links between the vectors of the sample (``query``) and all vectors, as numbers ``n``
    between two components ``a`` and ``b``. Those between different ones were missed."""
    rows = vectors.join(components, vectors.vec_id == components.node, "left").select("vec_id", "x", F.coalesce("component", "vec_id").alias("component"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, component = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for n, own in _by_length(batch.column(1)):
                if n in sample.parts:
                    queries, y = sample.parts[n]
                    row, query = np.nonzero(_unit(batch.column(1).take(pa.array(own))) @ y.T >= threshold)
                    other = ids[own[row]] != queries[query]
                    found = pd.DataFrame({"query": queries[query[other]], "b": component[own[row[other]]]})
                    counts = found.groupby(["query", "b"]).size().reset_index(name="n")
                    yield pa.RecordBatch.from_pandas(counts, pa.schema({"query": pa.int64(), "b": pa.int64(), "n": pa.int64()}), preserve_index=False)

    found = rows.mapInArrow(links, "query long, b long, n long").groupBy("query", "b").agg(F.sum("n").alias("n"))
    found = found.join(components, found.query == components.node, "left")
    return stored(found.select("query", F.coalesce("component", "query").alias("a"), "b", "n"))


def _connected_vectors(vectors: DataFrame, threshold: float) -> DataFrame:
    """Components of linked vectors: descents from more and more hyperplanes, until the audit
    finds its links in them. Links that only the last audit found count as well; in a table of
    no more than ``AUDITED`` vectors that makes the result exact."""
    count, sample = vectors.count(), _Sample(vectors)
    bits, calculated = _hyperplanes(count, threshold, sample.spread())
    lists, done, goal = None, 0, TABLES
    while True:
        for first in range(done, goal, TABLES):
            start = _starting_edges(vectors, sample, bits, range(first, min(first + TABLES, goal)), threshold)
            lists = _best_lists(start if lists is None else lists.union(start), threshold)
        lists, done = _descended(lists, vectors, threshold), goal
        edges = lists.filter("near is null").select("a", "b")
        components = stored(connected_components(edges))
        audit = _audited(vectors, components, sample, threshold)
        found = F.sum(F.when(F.col("a") == F.col("b"), F.col("n")).otherwise(0)) / F.sum("n")
        linked, recall = audit.groupBy("query").agg(found.alias("found")).agg(F.count("*"), F.coalesce(F.avg("found"), F.lit(1.0))).first()
        judged = linked >= ENOUGH_LINKED or done >= calculated
        if count <= AUDITED or judged and recall >= RECALL:
            return components if recall == 1 else stored(connected_components(edges.union(audit.select("a", "b"))))
        goal = done + TABLES if judged else calculated


def _links_within(vectors: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    """Exact number of vectors that every vector links with inside its component, itself and
    all equal ones included, from pairs of blocks."""
    members = components.join(vectors, components.node == vectors.vec_id).select("component", "vec_id", "x", "copies")
    sides = _in_pairs_of_blocks(members, COUNTED_BLOCK, "component").select("component", "vec_id", "x", "copies", "own", "i", "j")

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        x, copies = _unit(pa.array(list(rows["x"]), pa.list_(pa.float64()))), rows["copies"].to_numpy()
        left, right = (np.flatnonzero(rows["own"] == rows[c].iloc[0]) for c in ("i", "j"))
        near = x[left] @ x[right].T >= threshold
        n = np.zeros(len(rows), dtype=np.int64)
        if rows["i"].iloc[0] == rows["j"].iloc[0]:
            np.fill_diagonal(near, True)
        else:
            n[right] = copies[left] @ near
        n[left] = near @ copies[right]
        return pd.DataFrame({"vec_id": rows["vec_id"], "n": n})

    counts = sides.groupBy("component", "i", "j").applyInPandas(count, "vec_id long, n long")
    return counts.groupBy("vec_id").agg(F.sum("n").alias("n"))


@leaves_only_its_result
def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Links between ``embeddings`` (``vec_id``, ``embedding``) with a cosine of at least
    ``threshold``.

    Returns for each ``vec_id`` its number of links, the smallest ``vec_id`` they lead to as
    ``component_id``, and ``kept``, true for that one. Null, empty and zero vectors and those
    with null or non-finite components link with nothing, nor do vectors of different length.
    Of rows that repeat a ``vec_id`` the one with the smallest hash counts. Other columns are
    ignored.
    """
    each = embeddings.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min_by(F.col("embedding").cast("array<double>"), F.xxhash64("embedding")).alias("x")
    )
    each = stored(each)
    finite = F.forall("x", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    good = each.filter(F.col("vec_id").isNotNull() & finite & F.exists("x", lambda v: v != 0))
    vectors = stored(good.groupBy("x").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    components = _connected_vectors(vectors, threshold)
    links = _links_within(vectors, components, threshold)
    found = vectors.join(components, vectors.vec_id == components.node, "left").join(links, "vec_id", "left").select(
        F.col("x").alias("same"),
        (F.coalesce("n", "copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component"),
    )
    component = F.coalesce("component", "vec_id")
    return each.join(found, (F.col("x") == F.col("same")) & F.col("vec_id").isNotNull(), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among the embeddings of a data root."""
    return near_duplicate_vectors(read_corpus_table(spark, root, "embeddings"))
