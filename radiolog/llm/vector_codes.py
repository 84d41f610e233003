"""Short codes for vectors, with the codebooks learned from all of them.

Vectors become integers and are cut into parts; each part is replaced by the number of the
nearest entry in the codebook of its position. Blocks of vectors are kept as one dictionary
of the distinct integers in each dimension, and small numbers that point into it. So the
squared difference to every codebook entry is worked out once for each distinct integer,
and the distance of a part is a sum of looked-up values.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from radiolog.llm.scratch import leaves_only_its_result, read_corpus_table, stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Vectors in a block: few enough that two bytes can number the distinct integers.
BLOCK = 4096
#: Integers beyond this could overflow the sums of squares.
LARGEST = 1 << 26
#: Distinct labels up to which their totals are sent to every task (some 20 bytes each).
BROADCAST_LABELS = 1_000_000
_HEX = np.array([f"{i:02x}".encode() for i in range(256)])


def _integers(vectors: pa.Array, scale: int) -> np.ndarray:
    """Vectors (rows of equal length) times ``scale``, rounded down."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).astype(np.int64).reshape(len(vectors), -1 if len(vectors) else 0)


def _blocks(vectors: DataFrame, scale: int) -> DataFrame:
    """``vectors`` (``x``, ``other``) as dictionary-encoded blocks, stored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                rows = batch.slice(first, BLOCK)
                found = [np.unique(column, return_inverse=True) for column in _integers(rows.column(0), scale).T]
                codes = np.stack([c for _, c in found]).astype(np.uint16)
                others = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column(1))
                values = pa.array([[v.tolist() for v, _ in found]], pa.list_(pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays([others, values, pa.array([codes.tobytes()])], ["others", "dictionaries", "codes"])

    others = ArrayType(vectors.schema["other"].dataType)
    kind = StructType([StructField("others", others), StructField("dictionaries", ArrayType(ArrayType(LongType()))), StructField("codes", BinaryType())])
    return stored(vectors.select("x", "other").mapInArrow(run, kind))


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray], np.ndarray]]:
    """Other columns, dictionaries and codes (dimension x vector) of each block."""
    for batch in batches:
        for i in range(len(batch)):
            dictionaries = [np.asarray(d.values, dtype=np.int64) for d in batch.column(1)[i]]
            codes = np.frombuffer(batch.column(2)[i].as_py(), dtype=np.uint16)
            yield batch.column(0)[i].values, dictionaries, codes.reshape(len(dictionaries), -1)


def _assigned(dictionaries: list[np.ndarray], codes: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each vector's parts (part x vector), the first one of equals, and
    the squared distances summed over the parts. ``books`` is part x entry x position."""
    parts, entries, width = books.shape
    nearest = np.empty((parts, codes.shape[1]), dtype=np.int64)
    error = np.zeros(codes.shape[1], dtype=np.int64)
    for p in range(parts):
        distance = np.zeros((codes.shape[1], entries), dtype=np.int64)
        for k in range(width):
            table = (dictionaries[p * width + k][:, None] - books[p, :, k]) ** 2
            distance += table[codes[p * width + k]]
        nearest[p] = distance.argmin(axis=1)
        error += distance.min(axis=1)
    return nearest, error


def _next_books(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for _, dictionaries, codes in _opened(batches):
            nearest, _ = _assigned(dictionaries, codes, books)
            for p in range(parts):
                totals[p, :, width] += np.bincount(nearest[p], minlength=entries)
                for k in range(width):
                    # Sums of a block stay far below 2**53, so the weights are exact.
                    values = dictionaries[p * width + k][codes[p * width + k]]
                    totals[p, :, k] += np.bincount(nearest[p], weights=values, minlength=entries).astype(np.int64)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals.ravel()[used])], ["cell", "total"])

    totals = np.zeros(parts * entries * (width + 1), dtype=np.int64)
    for row in blocks.select("others", "dictionaries", "codes").mapInArrow(run, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
        totals[row[0]] = row[1]
    totals = totals.reshape(parts, entries, width + 1)
    counts = totals[:, :, width:]
    return np.where(counts > 0, totals[:, :, :width] // np.maximum(counts, 1), books)


def learn_codebooks(blocks: DataFrame, books: np.ndarray, rounds: int) -> np.ndarray:
    """``books`` after the given number of rounds of assigning all parts and averaging."""
    for _ in range(rounds):
        books = _next_books(blocks, books)
    return books


def _first_books(vectors: DataFrame, width: int, parts: int, entries: int, scale: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids; equal ids are ordered by vector."""
    rows = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "x").limit(entries).select("x").collect()
    start = _integers(pa.array([r.x for r in rows], pa.list_(pa.float64())), scale)
    return start.reshape(len(rows), parts, width).transpose(1, 0, 2)


@leaves_only_its_result
def _coded(embeddings: DataFrame, parts: int, entries: int, rounds: int, scale: int) -> DataFrame:
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    others = [c for c in embeddings.columns if c not in ("embedding", "code", "error", "codebooks_sha256")]
    good = embeddings.filter(finite).select("vec_id", F.col("embedding").cast("array<double>").alias("x"), F.struct(*others).alias("other"))
    result = StructType([*embeddings.select(*others).schema, StructField("code", StringType()), StructField("error", LongType()), StructField("codebooks_sha256", StringType())])
    first = good.orderBy(F.col("vec_id").asc_nulls_last(), "x").select(F.size("x").alias("n")).first()
    if first is None:
        return embeddings.sparkSession.createDataFrame([], result)
    if first.n == 0 or first.n % parts:
        raise ValueError(f"vectors of {first.n} components cannot be cut into {parts} equal parts")
    fits = (F.size("x") == first.n) & F.forall("x", lambda v: F.abs(v) * scale < LARGEST)
    vectors = good.filter(fits)
    blocks = _blocks(vectors, scale)
    start = _first_books(vectors, first.n // parts, parts, entries, scale)
    books = learn_codebooks(blocks, start, rounds)
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for other, dictionaries, codes in _opened(batches):
            nearest, error = _assigned(dictionaries, codes, books)
            names = np.ascontiguousarray(_HEX[nearest.T]).view(f"S{2 * parts}").ravel().astype(str)
            yield pa.RecordBatch.from_arrays([other, pa.array(names.tolist(), pa.string()), pa.array(error)], ["other", "code", "error"])

    kind = StructType([StructField("other", vectors.schema["other"].dataType), StructField("code", StringType()), StructField("error", LongType())])
    coded = blocks.mapInArrow(run, kind).select("other.*", "code", "error")
    unfit = good.filter(~fits).select("other.*", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    return coded.unionByName(unfit).withColumn("codebooks_sha256", F.lit(checksum))


def encode_vectors(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> DataFrame:
    """Codes of ``embeddings`` (``vec_id``, ``embedding``), learned from all of them.

    Components become ``floor(scale * x)``. The codebook of each part position starts with
    the vectors of the smallest ids and is improved for the given number of rounds. Returns
    the other columns with ``code`` (the entry of each part, two hexadecimal digits each),
    ``error`` (squared distances to these entries, summed) and ``codebooks_sha256``, a
    checksum of the final entries; existing columns of these names are replaced.

    Vectors that are null or hold null or non-finite components are left out. Repeated rows
    all count, also in the first codebook. Vectors of another length than that of the
    smallest id, and those whose integers reach ``LARGEST``, teach nothing and get null as
    code and error. An empty table gives no rows.
    """
    return _coded(embeddings, parts, entries, rounds, scale)


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Codes of the embeddings of a data root, each with the error of all vectors that have
    its label; those without a label count as one group."""
    coded = encode_vectors(read_corpus_table(spark, root, "embeddings"))
    totals = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    totals = F.broadcast(totals) if totals.count() <= BROADCAST_LABELS else totals
    return coded.join(totals, F.col("label").eqNullSafe(F.col("same")), "left").select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256"
    )
