"""Byte-level BPE: token ids of texts, and texts of token ids.

A pattern splits each text into words, and a word starts as its bytes. Every task holds the
words it has not met before as rows of (word, position, token) in a small DuckDB database.
A recursive query joins neighbouring tokens with the merge table and contracts the leftmost
pair of the lowest rank in each word, until no word has a pair left. Decoding joins token
ids with their bytes and puts these together by an ordered aggregation.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from radiolog.llm.scratch import read_corpus_table

#: Splits texts into words; ranks are learned and applied inside words only.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: File of ranks in the folder of vocabularies, used where none is named.
DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
#: Characters of text, and token ids, worked on at once.
TEXT_STEP = 1 << 20
IDS_STEP = 1 << 18
#: Words whose ids a task remembers, and new words in one run of the recursive query.
KNOWN_WORDS = 300_000
WORDS_AT_ONCE = 20_000
#: Bytes in a word up to which the query contracts it. It reads a word once for each pair,
#: so the few longer ones go through a queue of pairs instead.
LONG_WORD = 200

_MERGE = """
WITH RECURSIVE parts AS (
    SELECT word, pos, token, 0 AS step FROM first_parts
    UNION ALL
    SELECT p.word, p.pos, CASE WHEN p.pos = b.pos THEN b.merged ELSE p.token END, p.step + 1
    FROM parts p JOIN (
        SELECT word, min((merged::BIGINT << 32) + pos) AS lowest, (lowest & 4294967295)::INT AS pos,
               (lowest >> 32)::INT AS merged, arg_min(next_pos, (merged::BIGINT << 32) + pos) AS next_pos
        FROM (
            SELECT word, pos, (token::BIGINT << 32) + lead(token) OVER near AS pair,
                   lead(word) OVER near AS next_word, lead(pos) OVER near AS next_pos
            FROM parts WINDOW near AS (ORDER BY pos)
        ) q JOIN merges USING (pair)
        WHERE word = next_word GROUP BY word
    ) b ON b.word = p.word
    WHERE p.pos <> b.next_pos
)
SELECT word, list(token ORDER BY pos) AS ids
FROM parts JOIN (SELECT word, max(step) AS step FROM parts GROUP BY word) USING (word, step)
GROUP BY word ORDER BY word
"""

_JOIN_BYTES = """
SELECT row, unhex(string_agg(bytes, '' ORDER BY pos)) AS decoded
FROM ids LEFT JOIN tokens USING (id) GROUP BY row ORDER BY row
"""


@dataclass
class Vocabulary:
    """Ranks by the bytes of a token (a rank is also the token's id), and all pairs of
    tokens that make another one, as ``left << 32 | right``, with that one's id."""

    ranks: dict[bytes, int]
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a file with a token in base64 and its rank on each line."""
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        found = [
            ((ranks[token[:i]] << 32) + ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        pairs, merged = np.array(found, dtype=np.int64).reshape(-1, 2).T
        return cls(ranks, pairs, merged.astype(np.int32))


def _database(**tables: pa.Table) -> duckdb.DuckDBPyConnection:
    """An in-memory database of one thread that never writes to disk."""
    db = duckdb.connect(config={"threads": 1, "memory_limit": "512MB", "temp_directory": ""})
    for name, rows in tables.items():
        db.register("source", rows)
        db.execute(f"CREATE TABLE {name} AS SELECT * FROM source")
        db.unregister("source")
    return db


class _Encoder:
    """Token ids of words, remembered for the words of a task."""

    def __init__(self, vocabulary: Vocabulary):
        self.ranks = vocabulary.ranks
        self.bytes = np.array([vocabulary.ranks[bytes([i])] for i in range(256)], dtype=np.int32)
        self.db = _database(merges=pa.table({"pair": vocabulary.pairs, "merged": vocabulary.merged}))
        self.known: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, four bytes each."""
        words = [regex.findall(SPLIT, text) for text in texts]
        new = {word for found in words for word in found if word not in self.known}
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known = {}
            new = {word for found in words for word in found}
        self._learn(sorted(new))
        return [b"".join(map(self.known.__getitem__, found)) for found in words]

    def _learn(self, words: list[str]) -> None:
        rest = []
        for word in words:
            data = word.encode()
            rank = self.ranks.get(data)
            if rank is not None:
                self.known[word] = np.int32(rank).tobytes()
            elif len(data) > LONG_WORD:
                self.known[word] = self._long_word(data)
            else:
                rest.append((word, data))
        for first in range(0, len(rest), WORDS_AT_ONCE):
            part = rest[first : first + WORDS_AT_ONCE]
            data = np.frombuffer(b"".join(data for _, data in part), dtype=np.uint8)
            word = np.repeat(np.arange(len(part), dtype=np.int32), [len(data) for _, data in part])
            self.db.register("first_parts", pa.table({"word": word, "pos": np.arange(len(data), dtype=np.int32), "token": self.bytes[data]}))
            ids = self.db.sql(_MERGE).to_arrow_table()["ids"].combine_chunks()
            ends = ids.offsets.to_numpy() * 4
            flat = ids.values.to_numpy().astype(np.int32).tobytes()
            for (name, _), a, b in zip(part, ends, ends[1:]):
                self.known[name] = flat[a:b]

    def _long_word(self, data: bytes) -> bytes:
        """The same contraction with a queue of pairs, lowest rank and leftmost first."""
        size = len(data)
        end = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        queue: list[tuple[int, int, int]] = []

        def offer(start: int) -> None:
            if start >= 0 and end[start] < size:
                stop = end[end[start]]
                rank = self.ranks.get(data[start:stop])
                if rank is not None:
                    heapq.heappush(queue, (rank, start, stop))

        for start in range(size):
            offer(start)
        while queue:
            _, start, stop = heapq.heappop(queue)
            middle = end[start]
            if middle and middle < size and end[middle] == stop:
                end[start], end[middle] = stop, 0
                if stop < size:
                    before[stop] = start
                offer(before[start])
                offer(start)
        ids, at = [], 0
        while at < size:
            ids.append(self.ranks[data[at : end[at]]])
            at = end[at]
        return np.array(ids, dtype=np.int32).tobytes()


def _pieces(text: str) -> Iterator[str]:
    """A long text in parts, cut before white space that follows something else, where no
    word ever goes on."""
    start = 0
    while len(text) - start > TEXT_STEP:
        cut = regex.compile(r"\S(?=\s)").search(text, start + TEXT_STEP)
        if cut is None:
            break
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


def _by_size(sizes: Iterator[int], limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``limit`` in total."""
    first, total, row = 0, 0, -1
    for row, size in enumerate(sizes):
        total += size
        if total >= limit:
            yield first, row + 1
            first, total = row + 1, 0
    if first <= row:
        yield first, row + 1


def encode_texts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Token ids of ``documents`` (``doc_id``, ``text``) as ``doc_id``, ``ids``.

    Whole texts are encoded, without special tokens: strings that look like such are text.
    Null and empty texts have no ids. Repeated rows and null ids are returned as they come.
    Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(shared.value)
        for batch in batches:
            texts = batch.column(1)
            for a, b in _by_size((len(t.as_buffer() or b"") if t.is_valid else 0 for t in texts), TEXT_STEP):
                own = [t or "" for t in texts.slice(a, b - a).to_pylist()]
                if len(own) > 1 or len(own[0]) <= TEXT_STEP:
                    ids = encoder.ids(own)
                else:
                    ids = [b"".join(encoder.ids([piece])[0] for piece in _pieces(own[0]))]
                ends = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), lists], ["doc_id", "ids"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with the bytes of its ``ids`` as ``decoded``, in place of any such column.

    The result is binary, as ids need not end with a whole character. Null and empty lists
    give no bytes, nor do null and unknown ids.
    """
    encoded = encoded.drop("decoded")
    shared = encoded.sparkSession.sparkContext.broadcast({"id": list(vocabulary.ranks.values()), "bytes": [t.hex() for t in vocabulary.ranks]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        db = _database(tokens=pa.table(shared.value, pa.schema([("id", pa.int32()), ("bytes", pa.string())])))
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("ids"))
            sizes = lists.value_lengths().fill_null(0).to_numpy()
            for a, b in _by_size(sizes, IDS_STEP):
                ids = lists.slice(a, b - a).flatten()
                row = np.repeat(np.arange(b - a), sizes[a:b])
                texts: list[list[bytes]] = [[] for _ in range(a, b)]
                for first in range(0, len(ids), IDS_STEP):
                    part = ids.slice(first, IDS_STEP)
                    db.register("ids", pa.table({"row": row[first : first + IDS_STEP], "pos": np.arange(len(part)), "id": part}))
                    for i, decoded in db.sql(_JOIN_BYTES).fetchall():
                        texts[i].append(decoded or b"")
                rows = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([b"".join(t) for t in texts], pa.binary())], [*rows.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", BinaryType())]))


def tokenized_documents(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Number and checksum of the token ids of every document of a data root, and the
    checksum of the text decoded from them.

    ``ranks_path`` is a file that the calling process can read; without it, the multilingual
    vocabulary in the folder that ``TOKENIZER_DIR`` names is used.
    """
    vocabulary = Vocabulary.read(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
    texts = decode_ids(encode_texts(read_corpus_table(spark, root, "documents"), vocabulary), vocabulary)
    return texts.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
