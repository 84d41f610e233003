"""Fill-in-middle rearrangement of training texts, and its exact inverse.

Each text is cut in two random places between words. The part between them moves to the
end, behind marks that tell the parts apart, so that a model learns to fill gaps from both
sides. Whole blocks of texts are moved at once: the borders of the parts give a difference
array, its running sum the displacement of every byte, and one scatter writes the output.
The inverse finds the marks, works out the same displacements and gathers the bytes back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from radiolog.llm import words as W
from radiolog.llm.scratch import read_corpus_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = 3
#: Bytes whose displacements are worked out at a time.
STEP = 1 << 18
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARKED = np.zeros(256, dtype=bool)
_MARKED[[mark[1] for mark in (PREFIX, SUFFIX, MIDDLE)]] = True


def _marks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all marks in a block of texts and the rows that they are in."""
    at = np.flatnonzero((data[:-2] == PREFIX[0]) & (data[2:] == PREFIX[2]) & _MARKED[data[1:-1]]) if len(data) > 2 else np.zeros(0, np.int64)
    row = np.searchsorted(offsets, at, side="right") - 1
    whole = at + MARK <= offsets[row + 1]
    return at[whole], row[whole]


def _displaced(borders: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """For runs of bytes the places they are displaced to. The bytes from each of the
    ascending ``borders`` to the next one move by its shift."""
    steps = np.diff(shifts, prepend=0)
    moved = 0
    for low in range(0, size, STEP):
        high = min(low + STEP, size)
        a, b = np.searchsorted(borders, [low, high])
        shift = np.zeros(high - low, dtype=np.int64)
        np.add.at(shift, borders[a:b] - low, steps[a:b])
        shift[0] += moved
        np.cumsum(shift, out=shift)
        moved = shift[-1]
        yield slice(low, high), shift + np.arange(low, high)


def _characters(first_bytes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Number of characters from each start to each end."""
    if not len(start):
        return np.zeros(0, dtype=np.int64)
    counts = np.add.reduceat(np.append(first_bytes, False).view(np.uint8), np.stack([start, end], 1).ravel(), dtype=np.int64)
    return np.where(start < end, counts[::2], 0)


def rearrange(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, plain_percent: int, suffix_first_percent: int):
    """Rearrange a block of texts by four random numbers for each: two cuts, whether the
    text stays plain, and the order of the parts. Returns the output bytes and offsets, the
    number of units, the form, and the characters in prefix and middle."""
    first_bytes = (data & 0xC0) != 0x80
    letters = _LETTER[data]
    starts = first_bytes.copy()
    starts[1:] &= ~(letters[1:] & letters[:-1])
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    at = np.flatnonzero(starts)
    first = np.searchsorted(at, offsets)
    n = np.diff(first)
    picked = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    begin, end = offsets[:-1], offsets[1:]
    cuts = np.where(picked == n[:, None], end[:, None], np.append(at, len(data))[first[:-1, None] + picked])
    cut_1, cut_2 = cuts[:, 0], cuts[:, 1]

    plain = (begin == end) | (draws[:, 2] % 100 >= 100 - plain_percent)
    plain[_marks(data, offsets)[1]] = True
    suffix_first = ~plain & (draws[:, 3] % 100 < suffix_first_percent)
    out_offsets = np.concatenate([[0], np.cumsum(end - begin + np.where(plain, 0, 3 * MARK))])
    base = out_offsets[:-1]
    mark_1 = base
    mark_2 = base + MARK + np.where(suffix_first, end - cut_2, cut_1 - begin)
    mark_3 = base + 2 * MARK + (end - cut_2) + (cut_1 - begin)
    prefix_to = np.where(suffix_first, mark_2, mark_1) + MARK
    suffix_to = np.where(suffix_first, mark_1, mark_2) + MARK
    shifts = np.stack([prefix_to - begin, mark_3 + MARK - cut_1, suffix_to - cut_2], 1)
    shifts[plain] = (base - begin)[plain, None]

    out = np.empty(out_offsets[-1], dtype=np.uint8)
    for mark, places in ((PREFIX, np.where(suffix_first, mark_2, mark_1)), (SUFFIX, np.where(suffix_first, mark_1, mark_2)), (MIDDLE, mark_3)):
        out[places[~plain][:, None] + np.arange(MARK)] = np.frombuffer(mark, dtype=np.uint8)
    for run, places in _displaced(np.stack([begin, cut_1, cut_2], 1).ravel(), shifts.ravel(), len(data)):
        out[places] = data[run]
    form = np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))
    return out, out_offsets, n, form, _characters(first_bytes, begin, cut_1), _characters(first_bytes, cut_1, cut_2)


def put_back(data: np.ndarray, offsets: np.ndarray, suffix_first: np.ndarray, plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that ``rearrange`` made the given block from. A text that should hold
    three marks but doesn't stays as it is."""
    at, row = _marks(data, offsets)
    moved = np.flatnonzero(~plain & (np.bincount(row, minlength=len(plain)) == 3))
    marks = at[np.isin(row, moved)].reshape(-1, 3)
    begin, end = offsets[:-1], offsets[1:]
    lengths = end - begin
    lengths[moved] -= 3 * MARK
    new_offsets = np.concatenate([[0], np.cumsum(lengths)])
    base = new_offsets[:-1]

    borders = np.repeat(base[:, None], 3, axis=1)
    shifts = np.repeat((begin - base)[:, None], 3, axis=1)
    swapped = suffix_first[moved]
    one, two = marks[:, 1] - marks[:, 0] - MARK, marks[:, 2] - marks[:, 1] - MARK
    prefix_size, middle_size = np.where(swapped, two, one), end[moved] - marks[:, 2] - MARK
    borders[moved, 1] += prefix_size
    borders[moved, 2] += prefix_size + middle_size
    sources = np.stack([np.where(swapped, marks[:, 1], marks[:, 0]), marks[:, 2], np.where(swapped, marks[:, 0], marks[:, 1])], 1) + MARK
    shifts[moved] = sources - borders[moved]
    out = np.empty(new_offsets[-1], dtype=np.uint8)
    for run, places in _displaced(borders.ravel(), shifts.ravel(), len(out)):
        out[run] = data[places]
    return out, new_offsets


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Rearranged texts of ``documents`` (``doc_id``, ``text``).

    A text is cut between units, which are runs of ASCII letters and single other
    characters. Returns for each row ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``:

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, for ``suffix_first_percent`` of these texts
    * ``plain``: the text itself, for ``plain_percent`` of the texts, and for empty texts
      and those that hold a mark; both counts of characters are null

    Cuts and form depend only on ``seed`` and ``doc_id``, so repeated rows are treated alike
    and a rerun gives the same output. A null text is empty; a null id counts as an empty
    one. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = W.text_bytes(batch.column(1))
            numbers = batch.column(2).flatten().to_numpy().reshape(-1, 4)
            for a, b in W.blocks(data, offsets):
                out, ends, n, form, prefix, middle = rearrange(
                    data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], numbers[a:b], plain_percent, suffix_first_percent
                )
                plain = form == "plain"
                columns = [pa.array(n), pa.array(form.tolist(), pa.string()), pa.array(prefix, mask=plain), pa.array(middle, mask=plain), _strings(out, ends)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
                )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), draws.alias("draws"))
    return rows.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_texts(rearranged: DataFrame) -> DataFrame:
    """``rearranged`` with the original text of each row as ``restored``, worked out from
    ``form`` and ``output`` alone. A null output gives an empty text."""
    rearranged = rearranged.drop("restored")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = W.text_bytes(batch.column(batch.schema.get_field_index("output")))
            form = np.array(batch.column(batch.schema.get_field_index("form")).to_pylist(), dtype=object)
            for a, b in W.blocks(data, offsets):
                own = form[a:b]
                restored = put_back(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], own == "spm", (own != "spm") & (own != "psm"))
                rows = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*rows.columns, _strings(*restored)], [*rows.schema.names, "restored"])

    return rearranged.mapInArrow(run, StructType([*rearranged.schema, StructField("restored", StringType())]))


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """How each document of a data root is rearranged, with checksums of the output and of
    the text restored from it."""
    moved = restored_texts(fill_in_middle(read_corpus_table(spark, root, "documents")))
    sums = [F.sha2(F.col(c).cast("binary"), 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *sums)
